"""Append-only Parquet tables with idempotent writes, deduplicated by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, struct
from pyspark.sql.types import StructType

from classmill.runtime import create_local_dataframe
from classmill.sources.datasets import append_dataset, read_if_present
from classmill.sources.folders import exists, glob_uris

# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class AppendTable:
    """Definition of a single-writer table stored under ``name`` in a job's output directory.

    The last ``partition_by`` column is the row's date. It must be determined by the key, as must the non-null
    ``ranges`` columns that files are sorted by. Lookups of existing keys are then pruned to the date partitions and
    min/max bounds of the incoming rows, so the cost of an append does not grow with the table's history.
    """

    name: str
    schema: str
    keys: Sequence[str]
    ranges: Sequence[str]
    partition_by: Sequence[str] = ()

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return read_if_present(spark, f"{base_dir}/{self.name}", self.schema)

    def read_days(
        self, spark: SparkSession, base_dir: str, days: Iterable[date | int | None]
    ) -> DataFrame:
        """Read the partitions for ``days`` without listing or opening any other date partition."""
        table_uri, (*parent_columns, day_column) = (
            f"{base_dir}/{self.name}",
            self.partition_by,
        )
        parent_uris = (
            glob_uris(
                spark, "/".join([table_uri, *(f"{name}=*" for name in parent_columns)])
            )
            if parent_columns
            else [table_uri]
        )
        partition_names = [
            f"{day_column}={_NULL_PARTITION if day is None else day}" for day in days
        ]
        existing_paths = [
            path
            for parent in parent_uris
            for name in partition_names
            if exists(spark, path := f"{parent}/{name}")
        ]
        if not existing_paths:
            return create_local_dataframe(spark, [], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", table_uri)
            .parquet(*existing_paths)
            .select(*self._columns)
        )

    def append_new(self, df: DataFrame, base_dir: str) -> None:
        """Append the rows whose key is not already in the table. Keys must be unique within ``df``."""
        table_uri = f"{base_dir}/{self.name}"
        if exists(df.sparkSession, table_uri):
            df = df.join(self.neighbours(df, base_dir), list(self.keys), "left_anti")
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df = df.select(*self._columns).hint("rebalance", *self.partition_by)
        append_dataset(
            df.sortWithinPartitions(*self.partition_by, *self.ranges),
            table_uri,
            self.partition_by,
        )

    def neighbours(self, df: DataFrame, base_dir: str) -> DataFrame:
        """Return existing rows within the date partitions and min/max bounds of ``df``, covering all matching keys."""
        spark = df.sparkSession
        min_max_exprs = [array(F.min(name), F.max(name)) for name in self.ranges]
        if self.partition_by:
            days, *bounds = df.agg(
                collect_set(struct(self.partition_by[-1])), *min_max_exprs
            ).first()
            existing_df = self.read_days(spark, base_dir, [day for [day] in days])
        else:
            bounds = df.agg(*min_max_exprs).first()
            existing_df = self.read(spark, base_dir)
        for name, (lower, upper) in zip(self.ranges, bounds):
            existing_df = existing_df.filter(col(name).between(lower, upper))
        return existing_df

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names
