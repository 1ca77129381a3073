"""Predefined jobs that run the corpus operators on a directory of tables.

Each job is a function of ``(spark, data_dir)``. If an operator's output is as large as the corpus,
the job returns digests of that output instead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from digitlens.llm import bpe
from digitlens.llm.arrays import from_list_array
from digitlens.llm.host_rules import apply_host_rules
from digitlens.llm.importance import select_by_quality
from digitlens.llm.jaccard import JaccardJoin
from digitlens.llm.language import LanguageIdentifier
from digitlens.llm.packing import pack_documents, explode_pieces
from digitlens.llm.ppm import PPMModel
from digitlens.llm.search import quantize, top_k
from digitlens.llm.sharding import HashRing, assign_shards
from digitlens.llm.texts import from_bytes
from digitlens.llm.unigram import unigram_scores
from digitlens.llm.vocabulary import Vocabulary
from digitlens.sources.tables import table_path

END_OF_DOCUMENT_ID = 1
SHARDS = 24
# Storage size of each document, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _id_bytes(ids_col: str) -> Column:
    """Serialize token ids as little-endian unsigned 32-bit integers."""

    def serialize_ids(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_list_array(id_lists)
        return from_bytes(values.astype("<u4"), 4 * offsets).cast(pa.binary())

    return arrow_udf(serialize_ids, "binary")(ids_col)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, using the CRC-32 of its id as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules and its host's failure rate."""
    return apply_host_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode(read_corpus_table(spark, data_dir), vocabulary)
    return bpe.decode(encoded.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(_id_bytes("token_ids"), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product of each embedding with an id divisible by 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    docs = read_corpus_table(spark, data_dir)
    pieces = explode_pieces(pack_documents(docs, Vocabulary.load(), END_OF_DOCUMENT_ID))
    digest = crc32(_id_bytes("token_ids")).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 24 shards whose row counts differ by at most one.

    ``law`` names that balancing guarantee. Assignment also depends on shard load, so a document's
    id alone does not determine its shard on a larger ring, and ``grown_shard`` is null.
    """
    text = coalesce("text", lit("")).cast("binary")
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(metadata, HashRing(SHARDS)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_corpus_table(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of them ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(1, 3))
    identifier = LanguageIdentifier.train(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "language.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models, with a seventh of them ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    # Add a content hash to the join key and deduplicate one side, so duplicate rows do not fan out.
    keyed = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS content) AS doc_id", "text"
    )
    ppm_scores = PPMModel.train(train_docs).score(keyed).dropDuplicates(["doc_id"])
    scores = unigram_scores(keyed, train_docs).join(ppm_scores, "doc_id")
    return scores.withColumn("doc_id", col("doc_id.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        expr("code_bits / n_bytes AS bits_per_byte"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labeled good and sample the estimated good count."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return select_by_quality(read_corpus_table(spark, data_dir), labels)
