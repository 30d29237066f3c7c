"""Queries that evaluate previous runs from their stored holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.operators import curves, metrics
from classmill.plans.handoff import export_metrics, import_metrics
from classmill.plans.income import HOURS_RANGE
from classmill.runtime import new_scratch_uri
from classmill.sources.datasets import read_table

_RUN_KEYS = ["run_id"]

_VALID_SCORE_PREDICATE = (
    "label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)"
)

_POINTS_SQL = f"""
SELECT *, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS fpr
FROM (SELECT run_id, probability AS threshold,
             (sum(sum(label)) OVER above)::BIGINT AS tp, (sum(sum(1 - label)) OVER above)::BIGINT AS fp,
             (sum(sum(label)) OVER run)::BIGINT AS positives, (sum(sum(1 - label)) OVER run)::BIGINT AS negatives
      FROM holdout_scores WHERE {_VALID_SCORE_PREDICATE} GROUP BY run_id, probability
      WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY probability DESC))"""

_AUC_SQL = f"""
SELECT run_id, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN sum(roc) END AS au_roc,
       CASE WHEN positives > 0 AND negatives > 0 THEN sum(pr) END AS au_prc
FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER curve) * (recall + lag(recall, 1, 0) OVER curve) / 2 AS roc,
             (recall - lag(recall, 1, 0) OVER curve) * (precision + lag(precision, 1, precision) OVER curve) / 2 AS pr
      FROM ({_POINTS_SQL}) WINDOW curve AS (PARTITION BY run_id ORDER BY threshold DESC))
GROUP BY run_id, positives, negatives"""


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision and recall for each run."""
    return metrics.with_rates(
        metrics.confusion_counts(_read_holdout_scores(spark, data_dir), _RUN_KEYS)
    ).drop("accuracy")


CONFUSION_COUNTS_SQL = f"""
SELECT run_id,
       count(*) FILTER ({_VALID_SCORE_PREDICATE} AND label = 1 AND probability > 0.5) AS tp,
       count(*) FILTER ({_VALID_SCORE_PREDICATE} AND label = 0 AND probability > 0.5) AS fp,
       count(*) FILTER ({_VALID_SCORE_PREDICATE} AND label = 0 AND probability <= 0.5) AS tn,
       count(*) FILTER ({_VALID_SCORE_PREDICATE} AND label = 1 AND probability <= 0.5) AS fn,
       count(*) - tp - fp - tn - fn AS ignored, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM holdout_scores GROUP BY run_id
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run."""
    return curves.curve_areas(_read_holdout_scores(spark, data_dir), _RUN_KEYS).drop(
        "au_prc"
    )


AREA_UNDER_ROC_SQL = f"SELECT * EXCLUDE (au_prc) FROM ({_AUC_SQL})"


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each run."""
    return curves.curve_areas(_read_holdout_scores(spark, data_dir), _RUN_KEYS).drop(
        "au_roc"
    )


AREA_UNDER_PR_SQL = f"SELECT * EXCLUDE (au_roc) FROM ({_AUC_SQL})"


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ROC and precision-recall curve points, for plotting or threshold selection."""
    return curves.curve_points(_read_holdout_scores(spark, data_dir), _RUN_KEYS)


CURVE_POINTS_SQL = f"SELECT run_id, threshold, tp, fp, precision, recall, fpr AS false_positive_rate FROM ({_POINTS_SQL})"


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC and precision-recall AUC using about 1,000 score bins."""
    return curves.binned_areas(_read_holdout_scores(spark, data_dir), _RUN_KEYS)


def filter_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false positives for each run."""
    return metrics.filter_outcome(
        _read_holdout_scores(spark, data_dir), label=0, prediction=1
    ).drop("label")


FILTER_OUTCOME_SQL = f"""
SELECT run_id, record_id, probability FROM holdout_scores WHERE {_VALID_SCORE_PREDICATE} AND label = 0 AND probability > 0.5
"""


def slice_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for people who work more than 65 and fewer than 69 hours a week."""
    scored = _read_holdout_scores(spark, data_dir).join(
        read_table(spark, data_dir, "census_records"), "record_id"
    )
    sliced = metrics.slice_predictions(scored, "hours_per_week", *HOURS_RANGE)
    return sliced.select(
        "run_id",
        "record_id",
        "income",
        "label",
        "prediction",
        "probability",
        "hours_per_week",
    )


SLICE_PREDICTIONS_SQL = """
SELECT run_id, record_id, income, label,
       CASE WHEN probability BETWEEN 0 AND 1 AND NOT isnan(probability) THEN (probability > 0.5)::INT END AS prediction,
       probability, hours_per_week
FROM holdout_scores JOIN census_records USING (record_id)
WHERE hours_per_week > 65 AND hours_per_week < 69
"""


def decision_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekly hours threshold that separates each run's predicted classes, if one exists."""
    hours = read_table(spark, data_dir, "census_records").select(
        "record_id", col("hours_per_week").alias("hours")
    )
    return metrics.decision_boundary(
        _read_holdout_scores(spark, data_dir).join(hours, "record_id"),
        "hours",
        _RUN_KEYS,
    )


DECISION_BOUNDARY_SQL = """
SELECT run_id,
       min(hours_per_week) FILTER (probability <= 0.5) AS min_hours_0,
       max(hours_per_week) FILTER (probability <= 0.5) AS max_hours_0,
       min(hours_per_week) FILTER (probability > 0.5) AS min_hours_1,
       max(hours_per_week) FILTER (probability > 0.5) AS max_hours_1,
       CASE WHEN max_hours_0 < min_hours_1 THEN (max_hours_0::DOUBLE + min_hours_1) / 2
            WHEN max_hours_1 < min_hours_0 THEN (max_hours_1::DOUBLE + min_hours_0) / 2 END AS boundary
FROM holdout_scores JOIN census_records USING (record_id)
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND hours_per_week IS NOT NULL
GROUP BY run_id
"""


def release_metrics_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's release metrics to a file, then import them into the history as a downstream stage would."""
    scratch_uri = new_scratch_uri(spark, "handoff")
    export_metrics(_read_holdout_scores(spark, data_dir), f"{scratch_uri}/metrics")
    return import_metrics(
        spark, f"{scratch_uri}/metrics", f"{scratch_uri}/history", experiment="income"
    )


RELEASE_METRICS_HANDOFF_SQL = f"""
SELECT run_id, au_roc, au_prc, tp, fp, tn, fn FROM ({_AUC_SQL}) JOIN ({CONFUSION_COUNTS_SQL}) USING (run_id)
"""
