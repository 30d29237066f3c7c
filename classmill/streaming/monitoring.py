"""Streaming aggregations for monitoring requests and predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from classmill.operators.metrics import (
    confusion_counts,
    filter_valid_scores,
    with_rates,
)
from classmill.operators.ordering import last_per_key
from classmill.operators.requests import count_outcomes
from classmill.plans.serving import build_audit_records
from classmill.runtime import cached
from classmill.sources.append_table import AppendTable
from classmill.sources.keyed_table import KeyedTable
from classmill.streaming.runner import StreamConfig
from classmill.streaming.scoring import pin_model
from classmill.tracking.registry import RegisteredModel

_OUTCOME_COLUMNS = (
    "requests",
    "malformed",
    "records",
    "scored",
    "skipped",
    "positives",
)
_DAILY_SCHEMA = "audit_date date, batch bigint, " + ", ".join(
    f"{name} bigint" for name in _OUTCOME_COLUMNS
)
_METRICS_SCHEMA = (
    "run_id bigint, batch bigint, tp bigint, fp bigint, tn bigint, fn bigint, "
    "precision double, recall double, accuracy double"
)

_REQUEST_COUNTS = AppendTable(
    "tallies",
    f"request_id bigint, {_DAILY_SCHEMA}",
    ["request_id"],
    ["request_id"],
    ["audit_date"],
)


def read_daily_counts(spark: SparkSession, output_uri: str) -> DataFrame:
    """Read the daily counts written so far by ``start_audit_counts``."""
    return _daily_table(spark, output_uri).read().drop("batch")


def start_audit_counts(
    stream: StreamConfig, registered: RegisteredModel
) -> StreamingQuery:
    """Maintain daily counts of requests, failures, skipped records and positive predictions.

    Each request is deduplicated to one row of counts, tagged with the ID of the first batch that contained it. Each
    batch adds its own counts to the daily totals, however late the data is. Each date records the last batch
    applied to it, which makes replays idempotent.
    """

    def update_daily_counts(requests: DataFrame, batch_id: int) -> None:
        spark = requests.sparkSession
        batch_col = col("batch")
        with cached(
            count_outcomes(
                build_audit_records(registered, requests), ["request_id", "audit_date"]
            )
        ) as request_counts:
            _REQUEST_COUNTS.append_new(
                request_counts.withColumn("batch", lit(batch_id).cast("bigint")),
                stream.output_uri,
            )
            new_counts = (
                _REQUEST_COUNTS.neighbours(request_counts, stream.output_uri)
                .filter(batch_col == batch_id)
                .drop("request_id")
            )
        table = _daily_table(spark, stream.output_uri)
        existing_counts = table.read()
        if existing_counts.filter(batch_col >= batch_id).isEmpty():
            agg_exprs = [
                F.max(batch_col).alias("batch"),
                *[F.sum(name).alias(name) for name in _OUTCOME_COLUMNS],
            ]
            table.merge(
                existing_counts.unionByName(new_counts)
                .groupBy("audit_date")
                .agg(*agg_exprs)
            )

    pin_model(stream, registered)
    return stream.start(stream.rows("score_requests"), update_daily_counts)


def read_run_metrics(spark: SparkSession, output_uri: str) -> DataFrame:
    """Read the per-run metrics written so far by ``start_evaluation``."""
    return _metrics_table(spark, output_uri).read().drop("batch")


def start_evaluation(stream: StreamConfig) -> StreamingQuery:
    """Maintain each run's confusion matrix counts and rates. Streaming state holds only a few counters per run."""
    metrics = with_rates(
        confusion_counts(filter_valid_scores(stream.rows("holdout_scores")), ["run_id"])
    )

    def upsert_metrics(updates_df: DataFrame, batch_id: int) -> None:
        _metrics_table(updates_df.sparkSession, stream.output_uri).merge(
            updates_df.withColumn("batch", lit(batch_id))
        )

    return stream.start(metrics, upsert_metrics, mode="update")


def _daily_table(spark: SparkSession, output_uri: str) -> KeyedTable:
    keep_latest = partial(last_per_key, keys=["audit_date"], order=["batch"])
    return KeyedTable(spark, f"{output_uri}/daily_counts", _DAILY_SCHEMA, keep_latest)


def _metrics_table(spark: SparkSession, output_uri: str) -> KeyedTable:
    keep_latest = partial(last_per_key, keys=["run_id"], order=["batch"])
    return KeyedTable(spark, f"{output_uri}/run_metrics", _METRICS_SCHEMA, keep_latest)
