"""Language identification using character language models, with calibrated rejection.

Each language has a Kneser-Ney model. A text is assigned the language with the lowest per-character
cross-entropy. The prediction is rejected if that value is unusually high for the language, as with
noise or an unknown language, or if no language is clearly the most likely. Rejection thresholds and
confidence scores are calibrated on held-out labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, struct, xxhash64

from digitlens.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_sums,
    to_list_array,
)
from digitlens.llm.counts import partial_sum_by_key, most_frequent
from digitlens.llm.kneser_ney import KneserNey, hash_ngrams
from digitlens.llm.texts import from_bytes, map_texts, apply_text_udf, to_bytes
from digitlens.sources.folders import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Map control characters to spaces and all digits to 0.
_NORMALIZATION_TABLE = bytes.maketrans(
    bytes(range(32)) + b"123456789", b" " * 32 + b"0" * 9
)
# Hold out one in this many labelled texts for calibration.
_HOLDOUT_INTERVAL = 10
# Text length at which sampling noise affects cross-entropy about as much as the topic does.
_SHRINKAGE_LENGTH = 200
_SHARPNESS_GRID = np.geomspace(0.01, 10, 31)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the one ending at each character, and text offsets.

    Each text is lowercased, left-padded with spaces as initial context, and given a trailing space.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise(" " * (order - 1), lowercased, " ", "")
    normalized = to_bytes(padded)[0].tobytes().translate(_NORMALIZATION_TABLE).decode()
    windows = sliding_window_view(
        np.frombuffer(normalized.encode("utf-32-le"), "<u4"), order
    )
    encoded = pa.array(hash_ngrams(windows)).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    window_indices = np.empty(len(encoded.dictionary), np.int64)
    window_indices[ngram_ids] = np.arange(len(ngram_ids))

    lengths = pc.utf8_length(padded).to_numpy()
    cross_text_indices = (
        lengths_to_offsets(lengths)[1:-1, None] - np.arange(1, order)
    ).ravel()
    return (
        windows[window_indices],
        np.delete(ngram_ids, cross_text_indices),
        lengths_to_offsets(lengths - (order - 1)),
    )


def cross_entropies(
    models: Sequence[KneserNey], texts: pa.Array, order: int
) -> np.ndarray:
    """Return bits per character, with one row per text and one column per model."""
    ngrams, ngram_ids, offsets = _distinct_ngrams(texts, order)
    bits = [row_sums(model.bits(ngrams).take(ngram_ids), offsets) for model in models]
    return np.column_stack(bits) / np.diff(offsets)[:, None]


def count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Return the total ``count`` and holdout count (``reserved``) per ``lang`` and ``gram``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            ngrams, ngram_ids, offsets = _distinct_ngrams(lang_batch["text"], order)
            is_holdout = np.repeat(
                lang_batch["reserved"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            columns = {
                "lang": pa.repeat(lang, len(ngrams)).cast(pa.string()),
                "gram": from_bytes(ngrams, 4 * order * np.arange(len(ngrams) + 1)).cast(
                    pa.binary()
                ),
                "count": np.bincount(ngram_ids, minlength=len(ngrams)),
                "reserved": np.bincount(ngram_ids[is_holdout], minlength=len(ngrams)),
            }
            yield pa.table(columns).filter(columns["count"] > 0)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sum_by_key(
            (table for batch in batches for table in count_batch(batch)),
            ["lang", "gram"],
        )

    schema = "lang string, gram binary, count long, reserved long"
    return (
        map_texts(labelled_docs, count_partition, schema, "lang", "reserved")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"), F.sum("reserved").alias("reserved"))
    )


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters for cross-entropies with one row per text and one column per model.

    A text's excess entropy is its cross-entropy minus the language's ``typical`` value, shrunk
    towards zero for short texts. ``ceiling`` is each language's rejection threshold for that
    excess. ``sharpness`` scales the gaps between languages when converting them to probabilities.
    """

    typical: np.ndarray
    ceiling: np.ndarray
    sharpness: float

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_rejection: float,
    ) -> Calibration:
        """Calibrate on held-out texts, where ``labels`` holds each true language's column index.

        Each threshold is the conformal quantile of the language's own excess entropies, so at most
        a ``false_rejection`` fraction of new texts exceed it, given enough calibration data. It is
        raised to half the median excess of other languages' texts if that is higher. A language
        with no texts has no threshold. The sharpness is chosen to minimize log loss.
        """
        lang_masks = [labels == column for column in range(entropies.shape[1])]
        medians = (
            np.median(bits[mask]) if mask.any() else 0
            for bits, mask in zip(entropies.T, lang_masks)
        )
        baselines = np.fromiter(medians, float)

        def fit_threshold(excess: np.ndarray, mask: np.ndarray) -> float:
            if not mask.any():
                return math.inf
            rank = min(mask.sum(), math.ceil((mask.sum() + 1) * (1 - false_rejection)))
            min_threshold = 0 if mask.all() else np.median(excess[~mask]) / 2
            return max(np.sort(excess[mask])[rank - 1], min_threshold)

        def log_loss(sharpness: float) -> float:
            label_probs = _posteriors(entropies, lengths, sharpness)[
                np.arange(len(labels)), labels
            ]
            return -np.log(np.maximum(label_probs, 1e-6)).sum()

        thresholds = np.array(
            list(
                map(
                    fit_threshold,
                    _excess_entropies(entropies, lengths, baselines).T,
                    lang_masks,
                )
            )
        )
        return cls(
            baselines,
            thresholds,
            min(_SHARPNESS_GRID, key=log_loss) if len(labels) else 1.0,
        )


def _excess_entropies(
    entropies: np.ndarray, lengths: np.ndarray, baselines: np.ndarray
) -> np.ndarray:
    return (entropies - baselines) * np.sqrt(lengths / (lengths + _SHRINKAGE_LENGTH))[
        :, None
    ]


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Convert cross-entropies to posterior probabilities over languages.

    Characters are not independent, so evidence scales only with the square root of text length.
    """
    gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * np.sqrt(lengths)[:, None] * gaps)
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one model per language, in alphabetical order."""

    order: int
    languages: Sequence[str] = ()
    models: Sequence[KneserNey] = ()
    calibration: Calibration | None = None

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        false_rejection: float = 0.001,
        max_ngrams: int = 1_000_000,
        calibration_texts: int = 1000,
    ) -> LanguageIdentifier:
        """Train on the full text of every row with a non-null ``text`` and ``lang``.

        All n-grams are counted, but only the most frequent ``max_ngrams`` are kept, split evenly
        across languages, to bound the data collected and broadcast. A tenth of the texts is held
        out, selected by hash so that duplicates land in the same split. Up to ``calibration_texts``
        held-out texts per language are used for calibration. The final models are trained on both
        splits.
        """
        if order < 1 or not 0 <= false_rejection < 1:
            raise ValueError(
                "the order must be positive, and false_rejection a share below 1"
            )
        labelled_docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
            "text",
            "string(lang) AS lang",
            f"xxhash64(text) % {_HOLDOUT_INTERVAL} = 0 AS reserved",
        )
        counts = materialize(count_ngrams(labelled_docs, order))
        ngrams_per_lang = max_ngrams // max(1, counts.select("lang").distinct().count())
        top_ngrams = most_frequent(counts, ngrams_per_lang, within="lang").toArrow()
        languages = sorted(top_ngrams["lang"].unique().to_pylist())
        if not languages:
            return cls(order)

        models, calibration_models = [], []
        for lang in languages:
            lang_table = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
            ngrams = (
                to_bytes(lang_table["gram"].combine_chunks())[0]
                .view("<u4")
                .reshape(-1, order)
            )
            total_counts = lang_table["count"].to_numpy()
            train_counts = total_counts - lang_table["reserved"].to_numpy()
            models.append(KneserNey(ngrams, total_counts))
            calibration_models.append(
                KneserNey(ngrams[train_counts > 0], train_counts[train_counts > 0])
            )

        uncalibrated = cls(order, languages, calibration_models)
        sample = uncalibrated._measure(
            labelled_docs.filter("reserved"), calibration_texts
        )
        return cls(order, languages, models, Calibration.fit(*sample, false_rejection))

    def _measure(
        self, docs: DataFrame, limit: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return entropies, lengths and labels for up to ``limit`` distinct texts per language."""
        identifier_bc = docs.sparkSession.sparkContext.broadcast(self)

        def compute_entropies(texts: pa.Array) -> pa.Array:
            entropies = cross_entropies(
                identifier_bc.value.models, texts, identifier_bc.value.order
            )
            return to_list_array(
                entropies.ravel(), entropies.shape[1] * np.arange(len(texts) + 1)
            )

        is_eligible = col("lang").isin(*self.languages) & col("text").rlike(
            _LETTER_PATTERN
        )
        candidates = docs.filter(is_eligible).select(
            "lang",
            xxhash64("lang", "text").alias("draw"),
            length("text").alias("length"),
            apply_text_udf(docs.sparkSession, compute_entropies, "array<double>").alias(
                "entropies"
            ),
        )
        # Use inverted hashes as counts to sample without shuffling a language into one partition.
        priority = expr(f"{2**62} div (1 + shiftrightunsigned(draw, 2))")
        ranked = materialize(candidates.distinct().withColumn("count", priority))
        sample = most_frequent(ranked, limit, within="lang").toArrow()
        entropies = from_list_array(sample["entropies"].combine_chunks())[0]
        labels = pc.index_in(sample["lang"], pa.array(self.languages)).to_numpy()
        return (
            entropies.reshape(-1, len(self.models)),
            sample["length"].to_numpy(),
            labels,
        )

    def _predict_chunk(self, texts: pa.Array) -> pa.StructArray:
        entropies = cross_entropies(self.models, texts, self.order)
        lengths = pc.utf8_length(texts).to_numpy()
        calibration = self.calibration
        best_lang = entropies.argmin(axis=1)
        best_indices = np.arange(len(texts)), best_lang
        score = _posteriors(entropies, lengths, calibration.sharpness)[best_indices]
        is_outlier = (
            _excess_entropies(entropies, lengths, calibration.typical)[best_indices]
            > calibration.ceiling[best_lang]
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        columns = {
            "lang_pred": pc.if_else(
                has_letter, pa.array(self.languages).take(best_lang), UNDETERMINED
            ),
            "score": score * has_letter,
            "cross_entropy": pa.array(entropies[best_indices], mask=~has_letter),
            "rejected": ~has_letter | is_outlier | (score <= 0.5),
        }
        return pa.record_batch(columns).to_struct_array()

    def predict(self, docs: DataFrame, output: str = "language") -> DataFrame:
        """Add a prediction struct ``output`` from each row's full ``text``, without a shuffle.

        ``lang_pred`` is the most likely language, with ties broken alphabetically. ``score`` is its
        probability among the known languages and ``cross_entropy`` is its bits per character.
        ``rejected`` is true if the text is an outlier for that language or scores at most 0.5.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected, as are
        all texts if no languages were trained. All rows are preserved, including duplicates, and so
        are all columns except an existing ``output``. Empty input gives an empty result.
        """
        if not self.languages:
            fallback = struct(*map(lit, (UNDETERMINED, 0.0, None, True)))
            return docs.withColumn(
                output, fallback.cast(f"struct<{_PREDICTION_SCHEMA}>")
            )
        identifier_bc = docs.sparkSession.sparkContext.broadcast(self)
        prediction_col = apply_text_udf(
            docs.sparkSession,
            lambda texts: identifier_bc.value._predict_chunk(texts),
            _PREDICTION_SCHEMA,
        )
        return docs.withColumn(output, prediction_col)
