"""Pass holdout metrics from the training stage to the release stage through a metrics file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, xxhash64

from classmill.operators.curves import holdout_metrics
from classmill.tracking.history import RunHistory
from classmill.tracking.metrics_file import read_metrics, write_metrics
from classmill.tracking.runs import HOLDOUT_METRICS


def export_metrics(scores: DataFrame, metrics_uri: str) -> None:
    """Evaluate each run's holdout predictions and write one JSON record per run (training stage)."""
    write_metrics(holdout_metrics(scores, ["run_id"]), metrics_uri)


def import_metrics(
    spark: SparkSession, metrics_uri: str, history_uri: str, experiment: str
) -> DataFrame:
    """Read the exported metrics, merge them into the run history, and return them (release stage)."""
    metrics = read_metrics(spark, metrics_uri)
    metric_cols = [
        col(name).cast("double").alias(metric_name)
        for name, metric_name in HOLDOUT_METRICS.items()
    ]
    entries = metrics.unpivot(
        "run_id", metric_cols, "metric", "metric_value"
    ).withColumns(
        {
            "entry_id": xxhash64("run_id", "metric"),
            "parent_run_id": lit(None).cast("bigint"),
            "experiment": lit(experiment),
            "run_name": lit("release"),
            "logged_at": current_timestamp(),
            "list_value": lit(None).cast("array<string>"),
        }
    )
    RunHistory(spark, history_uri).merge(entries)
    return metrics
