"""Detect fabricated volumes, using audit findings as labels.

A *case* is one symbol's volumes in one calendar year, subject to a minimum sample size.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from digitlens.dimensions import D1, D2
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.conformity import goodness_of_fit, compute_verdicts
from digitlens.operators.histogram import histogram
from digitlens.operators.layout import PartitionLayout, required_task_count
from digitlens.operators.ordered import RunningAggregate, SortedRanges
from digitlens.operators.ranking import latest, top_n_per_group
from digitlens.operators.series import with_dimensions, with_signature
from digitlens.plans.inputs import filter_usable_volumes, with_quote_year
from digitlens.sources.folders import Folder, materialize, resolve_output_folder
from digitlens.sources.tables import read_table

log = logging.getLogger(__name__)

CASE = ["symbol", "quote_year"]
MIN_CASE_SAMPLE_SIZE = 30

# Second digits start at 0, so these counts are indexed by digit + 1.
_SECOND_DIGIT_COUNTS = DigitCounts(
    "second_n", tuple(f"second_c{digit}" for digit in D2.digits), D2.probabilities
)
_FOLD = """CASE WHEN fabricated IS NULL THEN 'unlabelled'
                WHEN quote_year % 4 = 0 THEN 'test' ELSE 'train' END"""


def case_labels(audits: DataFrame) -> DataFrame:
    """Return the latest non-null ``fabricated`` label for each symbol and year that has one."""
    labelled_df = audits.filter("fabricated IS NOT NULL").withColumnRenamed(
        "audit_year", "quote_year"
    )
    order_cols = ["reviewed_on", "audit_id"]
    layout = PartitionLayout.measure(labelled_df, CASE, counts_per_group=1)
    labels = layout.count(labelled_df, lambda df, keys: latest(df, keys, order_cols))
    if layout.tasks and layout.long:
        labels = latest(layout.together(labels), CASE, order_cols)
    return labels.select(*CASE, "fabricated")


def _case_signatures(quotes: DataFrame) -> DataFrame:
    return with_signature(with_quote_year(filter_usable_volumes(quotes)), "volume")


def case_features(quotes: DataFrame) -> DataFrame:
    """Return one row per case with its sample size ``n`` and a ``features`` vector.

    The features are the first- and second-digit proportions and their mean absolute deviations
    (MAD) from Benford's law. A square-root transform stabilizes the variance, giving rare and
    common digits about the same sampling noise.
    """
    digit_counts = (
        with_dimensions(_case_signatures(quotes), [D1, D2])
        .groupBy(*CASE)
        .agg(*FIRST_DIGIT_COUNTS.count(), *_SECOND_DIGIT_COUNTS.count("d2 + 1"))
        .filter(f"n >= {MIN_CASE_SAMPLE_SIZE}")
        .withColumns(
            {
                "first_mad": FIRST_DIGIT_COUNTS.mad(),
                "second_mad": _SECOND_DIGIT_COUNTS.mad(),
            }
        )
    )
    features = (
        *FIRST_DIGIT_COUNTS.shares,
        *_SECOND_DIGIT_COUNTS.shares,
        "first_mad",
        "second_mad",
    )
    sqrt_features = F.expr(
        f"array({', '.join(f'sqrt(coalesce({expr}, 0))' for expr in features)})"
    )
    return digit_counts.select(
        *CASE, "n", array_to_vector(sqrt_features).alias("features")
    )


def _new_model_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path for the next model version, so earlier versions are not overwritten."""
    versions = [
        int(name) for name in Folder(spark, model_dir).names() if name.isdigit()
    ]
    return f"{model_dir}/{max(versions, default=0) + 1}"


def fabrication_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each case from 0 to 1 for fabrication, using logistic regression on digit features.

    Years divisible by four are held out as the test set, and their ROC AUC is logged. The model is
    saved and then reloaded for scoring. If the training set does not contain both classes, no model
    is trained and every score is 0.5.
    """
    labels = case_labels(read_table(spark, data_dir, "audits"))
    cases = materialize(
        case_features(read_table(spark, data_dir, "quotes"))
        .join(labels, CASE, "left")
        .selectExpr(
            *CASE,
            "n",
            "features",
            f"{_FOLD} AS fold",
            "double(int(fabricated)) AS label",
        )
    )
    has_both_classes = dict(
        cases.groupBy("fold").agg(F.expr("min(label) < max(label)")).collect()
    )
    if not has_both_classes.get("train"):
        log.warning(
            "the training years lack one of the two findings; no model is learned"
        )
        return cases.select(*CASE, "n", "fold", lit(0.5).alias("score"))

    path = _new_model_path(
        spark, f"{resolve_output_folder(spark, output_dir)}/fabrication_model"
    )
    estimator = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4)
    estimator.fit(cases.filter("fold = 'train'")).save(path)
    predictions = LogisticRegressionModel.load(path).transform(cases)

    if has_both_classes.get("test"):
        auc = BinaryClassificationEvaluator().evaluate(
            predictions.filter("fold = 'test'")
        )
        log.info(
            "model %s: area under the ROC curve of the test fold is %.4f", path, auc
        )
    else:
        log.warning(
            "model %s: the test fold lacks one of the two findings, so has no curve",
            path,
        )
    # Round for reproducibility: the last digits depend on task completion order during training.
    score = F.round(vector_to_array("probability")[1], 8)
    return predictions.select(*CASE, "n", "fold", score.alias("score"))


def best_cutoffs(cases: DataFrame) -> DataFrame:
    """Find the cutoff per ``dimension`` at which ``mad >= cutoff`` best predicts ``fabricated``.

    Maximizes Youden's index (true-positive rate minus false-positive rate) using exact integer
    arithmetic. Ties go to the largest cutoff. Dimensions without both classes are omitted.
    """
    cases = materialize(cases.selectExpr("dimension", "mad AS cutoff", "fabricated"))
    layout = PartitionLayout(
        ["dimension", "cutoff"], required_task_count(cases, cases.count())
    )
    agg_exprs = (
        "count_if(fabricated) AS made_up",
        "count_if(NOT fabricated) AS genuine",
    )
    counts = layout.count(
        cases, lambda df, keys: df.groupBy(*keys).agg(*map(F.expr, agg_exprs))
    )
    ranges = SortedRanges.cut(
        counts, ["dimension"], [desc("cutoff")], layout.tasks
    ).with_running(
        {
            "made_up_above": RunningAggregate("sum", "made_up"),
            "genuine_above": RunningAggregate("sum", "genuine"),
            "positives": RunningAggregate("sum", "made_up", whole_group=True),
            "negatives": RunningAggregate("sum", "genuine", whole_group=True),
        }
    )
    roc_df = ranges.rows.filter("positives > 0 AND negatives > 0").selectExpr(
        "dimension",
        "cutoff",
        "positives",
        "negatives",
        "made_up_above + made_up AS true_flags",
        "genuine_above + genuine AS false_flags",
    )
    youden_j = F.expr(
        "CAST(true_flags AS decimal(19)) * negatives - CAST(false_flags AS decimal(19)) * positives"
    )
    return top_n_per_group(
        roc_df, ["dimension"], [youden_j.desc(), desc("cutoff")], 1
    ).drop("place")


def _case_tests(quotes: DataFrame) -> DataFrame:
    return goodness_of_fit(histogram(_case_signatures(quotes), CASE), CASE)


def mad_cutoff_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the MAD cutoff per dimension that best separates fabricated from genuine volumes.

    MAD is rounded to nine decimals so that equal values compare equal in any summation order.
    """
    cases = (
        _case_tests(read_table(spark, data_dir, "quotes"))
        .withColumn("case_n", F.max("n").over(Window.partitionBy(*CASE)))
        .filter(f"case_n >= {MIN_CASE_SAMPLE_SIZE} AND n > 0")
        .join(case_labels(read_table(spark, data_dir, "audits")), CASE)
    )
    return best_cutoffs(cases.withColumn("mad", F.round("mad", 9)))


def verdict_audit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based verdicts against audit findings.

    For each verdict (null means undecided), ``fabricated_share`` is the fraction of its audited
    cases that were found to be fabricated.
    """
    verdicts = compute_verdicts(
        _case_tests(read_table(spark, data_dir, "quotes")), CASE
    )
    return (
        verdicts.filter(f"n >= {MIN_CASE_SAMPLE_SIZE}")
        .join(case_labels(read_table(spark, data_dir, "audits")), CASE, "left")
        .groupBy("final_grade")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr("count(fabricated) AS audited"),
            F.expr("count_if(fabricated) AS found_fabricated"),
            F.expr("avg(int(fabricated)) AS fabricated_share"),
        )
    )


JOBS = (fabrication_classifier, mad_cutoff_calibration, verdict_audit_agreement)
