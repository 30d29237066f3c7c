"""Run history: the latest state of each run, updated incrementally from the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from classmill.functions.general import nan_to_null
from classmill.sources.keyed_table import KeyedTable
from classmill.tracking.runs import ENTRY_ORDER

# Maps each numeric metric column to its aliases in the run log, including misspellings.
NUMERIC_METRICS = {
    "reg": ("reg",),
    "au_roc": ("au_roc",),
    "au_prc": ("au_prc",),
    "accuracy": ("accuracy",),
    "loss": ("loss",),
    "tp": ("truePositive", "truePostive"),
    "fp": ("falsePositive", "falsePostive"),
    "tn": ("trueNegative",),
    "fn": ("falseNegative",),
}

_ENTRY_ORDER_FIELDS = "logged_at: timestamp, entry_id: bigint"
_STORED_SCHEMA = ", ".join(
    [
        "run_id bigint",
        f"latest struct<{_ENTRY_ORDER_FIELDS}, parent_run_id: bigint, experiment: string, run_name: string>",
        *[
            f"{name} struct<{_ENTRY_ORDER_FIELDS}, value: double>"
            for name in NUMERIC_METRICS
        ],
        f"column_list struct<{_ENTRY_ORDER_FIELDS}, value: array<string>>",
    ]
)


class RunHistory:
    """A table of the latest metadata and metrics for each run, keyed by ``run_id``.

    Values are stored in structs that sort by entry timestamp and id, and a merge takes the maximum of each column.
    Merges are therefore idempotent and order-independent, and late-arriving data never overwrites a newer value.
    """

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._table = KeyedTable(spark, uri, _STORED_SCHEMA, _merge_latest_values)

    def merge(self, entries: DataFrame) -> None:
        """Upsert a batch of run log entries into the history."""
        metric_value = nan_to_null(col("metric_value"))
        self._table.merge(
            entries.select(
                "run_id",
                struct(*ENTRY_ORDER, "parent_run_id", "experiment", "run_name").alias(
                    "latest"
                ),
                *[
                    _timestamped_metric(aliases, metric_value).alias(name)
                    for name, aliases in NUMERIC_METRICS.items()
                ],
                _timestamped_metric(("columns",), col("list_value")).alias(
                    "column_list"
                ),
            )
        )

    def read(self) -> DataFrame:
        """Return each run's metadata and the latest value of each metric."""
        return self._table.read().select(
            "run_id",
            "latest.parent_run_id",
            "latest.experiment",
            "latest.run_name",
            col("latest.logged_at").alias("last_logged_at"),
            *[
                col(f"{name}.value").alias(name)
                for name in (*NUMERIC_METRICS, "column_list")
            ],
        )


def _timestamped_metric(aliases: tuple[str, ...], value: Column) -> Column:
    return when(
        col("metric").isin(*aliases), struct(*ENTRY_ORDER, value.alias("value"))
    )


def _merge_latest_values(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id").agg(
        *[F.max(name).alias(name) for name in rows.drop("run_id").columns]
    )
