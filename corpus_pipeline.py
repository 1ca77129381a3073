"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and fits
any model it needs on its input documents. All stages but the last are filters that preserve the
schema and row values. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, struct

from digitlens.functions.literals import quoted
from digitlens.llm.importance import select_by_quality
from digitlens.llm.jaccard import JaccardJoin
from digitlens.llm.language import LanguageIdentifier
from digitlens.llm.packing import pack_documents, explode_pieces
from digitlens.llm.queries import END_OF_DOCUMENT_ID, read_corpus_table
from digitlens.llm.vocabulary import Vocabulary
from digitlens.operators.joins import Lookup
from digitlens.sources.folders import materialize, resolve_output_folder


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against ``ids``, dropping null IDs."""
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    joined = Lookup(ids.select("doc_id"), ["doc_id"]).join(docs_with_id, how, once=True)
    return joined.select(*map(quoted, docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, targeting the high-quality documents in ``labels``.

    Rows with a null ID or no words are also dropped. Rows sharing an ID are filtered as a group.
    """
    selection = select_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _filter_by_ids(docs, selection.filter("NOT kept"), "anti")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    ``lang`` is nullable. If it is null in every row, there is no training data and all rows pass.
    """
    identifier = LanguageIdentifier.train(docs)
    if not identifier.languages:
        return docs
    predictions = identifier.predict(docs.select("text", struct("*").alias("document")))
    return predictions.filter("NOT language.rejected").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per cluster.

    Documents match when the Jaccard similarity of their five-word shingles is at least 0.8.
    Documents with no words are kept, and rows with a null ID are dropped.
    """
    clusters = JaccardJoin(width=5, threshold=0.8).groups(docs).filter("linked")
    duplicate_ids = materialize(
        clusters.groupBy("doc_id")
        .agg(expr("max(component_id = doc_id) AS leads"), count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    unique_docs = _filter_by_ids(docs, duplicate_ids, "anti")
    canonical_ids = duplicate_ids.filter("leads")
    if canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_ids(docs, canonical_ids, "semi").dropDuplicates(["doc_id"])
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return one row per piece, with its token IDs."""
    return explode_pieces(pack_documents(docs, Vocabulary.load(), END_OF_DOCUMENT_ID))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet to a new directory under ``output_dir`` (default: the
    session's shared directory) and read back as the input of the next stage.
    """
    run_dir = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
