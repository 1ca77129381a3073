"""Brute-force reference implementations of some corpus jobs in DuckDB SQL."""

_LOWERCASE_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
# Bitwise CRC-32 of the id as a string. 3988292384 is the reflected polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    list_transform(string_split(doc_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
    lambda crc, byte: list_reduce(
        range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
    4294967295))"""

# The columns of ``host_quality`` that depend only on the document text.
TEXT_MEASURES = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS gram
    FROM parts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) t(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

# The columns of ``language_model_scores`` that come from the unigram model.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
