"""Small synthetic corpora for the tests."""

import random
import re

from tests.support import frame

# Column names that the operators use in intermediate or output DataFrames.
COLLIDING_COLUMNS = (
    "count",
    "key",
    "row",
    "rank",
    "position",
    "words",
    "host",
    "score",
    "kept",
    "start",
    "reserved",
    "good",
    "block",
    "document",
    "language",
    "dotted.name",
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly".split(),
    "de": "en er ch ein sch ung ge be ver keit ö ü tz".split(),
    "el": "κα λο με ρα το σου νι πο δε φυ".split(),
    "fr": "le é ou ai eau ment que oi eux è ier ç".split(),
}


def words_of(text):
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return [
        word.decode() for word in re.findall(rb"\S+", (text or "").encode().lower())
    ]


def generate_text(rng, num_words, lang="en"):
    """Generate a text of ``num_words`` synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1) + "q"
    return " ".join(words)


def edge_case_texts(long_text_words=30_000):
    """Return null, empty, blank, short, duplicate, special-character and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "one ",
        "two words",
        "Two\nWORDS",
        "a a a a a a a",
        "12 345 !!",
        "ÉTÉ été no break \x00 😀 漢字",
        "line\r\nline\r\n\n \nline\nline",
        "before<|endoftext|> after",
        "x" * 5000,
        generate_text(random.Random(0), long_text_words),
    ]


def documents(spark, texts):
    """Create a documents DataFrame with IDs from 0 and extra columns that test name collisions."""
    return with_colliding_columns(
        frame(spark, "doc_id long, text string", enumerate(texts))
    )


def with_colliding_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in COLLIDING_COLUMNS))


def collect_by_doc_id(df):
    """Collect a small DataFrame into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
