"""Run log: an append-only table with one entry per metric value logged by a training run."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from classmill.functions.general import all_not_null, utc_date, nan_to_null
from classmill.operators.ordering import last_per_key
from classmill.runtime import create_local_dataframe
from classmill.schemas import TABLE_SCHEMAS
from classmill.sources.datasets import append_dataset

Metrics = Mapping[str, float | Sequence[object] | None]

# Sort key for log entries: timestamp, with the entry id as a tiebreaker.
ENTRY_ORDER = ["logged_at", "entry_id"]

# Maps each holdout metric to its name in the run log.
HOLDOUT_METRICS = {
    "au_roc": "au_roc",
    "au_prc": "au_prc",
    "tp": "truePositive",
    "fp": "falsePositive",
    "tn": "trueNegative",
    "fn": "falseNegative",
}


def new_id() -> int:
    """Generate a random non-negative bigint id, so jobs do not need a shared counter."""
    return secrets.randbits(63)


@dataclass(frozen=True)
class Run:
    """A training or evaluation run, optionally nested under a parent run."""

    experiment: str
    run_name: str
    parent_run_id: int | None = None
    run_id: int = field(default_factory=new_id)

    def child(self, run_name: str) -> Run:
        """Create a child run in the same experiment."""
        return Run(self.experiment, run_name, self.run_id)


def get_holdout_metrics(results: Mapping[str, float | None]) -> dict[str, float | None]:
    """Return the AUC metrics and confusion matrix counts, keyed by their run log names."""
    return {logged_name: results[name] for name, logged_name in HOLDOUT_METRICS.items()}


def log_runs(
    spark: SparkSession, uri: str, metrics_by_run: Mapping[Run, Metrics]
) -> None:
    """Append scalar and list metrics to the run log, writing a single file so the append is atomic."""
    now = datetime.now(UTC)
    entries = [
        vars(run)
        | {"entry_id": new_id(), "logged_at": now, "metric": metric}
        | (
            {"list_value": [str(item) for item in value]}
            if isinstance(value, Sequence)
            else {"metric_value": value}
        )
        for run, metrics in metrics_by_run.items()
        for metric, value in metrics.items()
    ]
    append_dataset(
        create_local_dataframe(spark, entries, TABLE_SCHEMAS["run_log"]).coalesce(1),
        uri,
    )


def get_latest_entries(run_log: DataFrame, metric: str) -> DataFrame:
    """Return each run's latest entry for ``metric``, with the value in a column of that name. NaN becomes null."""
    entries = run_log.filter(col("metric") == metric).drop("metric", "list_value")
    latest = last_per_key(entries, ["run_id"], ENTRY_ORDER)
    return latest.withColumn(metric, nan_to_null(col("metric_value"))).drop(
        "metric_value"
    )


def select_best_runs(run_log: DataFrame, metric: str = "au_roc") -> DataFrame:
    """For each parent run, return the child with the highest latest ``metric`` value and the ``candidates`` count.

    Ties are broken by ``run_name`` and then ``run_id``, both ascending.
    """
    candidates = get_latest_entries(run_log, metric).filter(
        all_not_null(["parent_run_id", metric])
    )
    sort_key = struct(-col(metric), "run_name", "run_id")
    best_run = min_by(struct("experiment", "run_id", "run_name", metric), sort_key)
    best_per_parent = candidates.groupBy("parent_run_id").agg(
        best_run.alias("best"), count("*").alias("candidates")
    )
    return best_per_parent.select("parent_run_id", "best.*", "candidates")


def trace_lineage(
    requests: DataFrame, registry: DataFrame, run_log: DataFrame, model_name: str
) -> DataFrame:
    """Count daily ``requests`` and ``callers`` per model version, and join its training run and holdout ``au_roc``.

    Traffic is aggregated to one row per day and version before the join, and payloads are not read.
    """
    keys = ["audit_date", "model_version"]
    calls = requests.withColumn("audit_date", utc_date(col("received_at"))).select(
        "request_id", *keys, "caller_id"
    )
    per_caller = calls.distinct().groupBy(*keys, "caller_id").count()
    traffic = per_caller.groupBy(*keys).agg(
        F.sum("count").alias("requests"), count("caller_id").alias("callers")
    )
    versions = registry.filter(col("model_name") == model_name).select(
        "model_version", "run_id", "registered_at"
    )
    scores = get_latest_entries(
        run_log.join(versions, "run_id", "left_semi"), "au_roc"
    ).select("run_id", "au_roc")
    lineage = traffic.join(
        versions.join(scores, "run_id", "left"), "model_version", "left"
    )
    return lineage.select(*traffic.columns, "run_id", "registered_at", "au_roc")
