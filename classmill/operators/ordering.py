"""Deduplication, running totals, sampling and ranking that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    first,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType

from classmill.functions.general import seeded_digest
from classmill.runtime import checkpoint
from classmill.schemas import SEED


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(df, keys, order, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>`` (inclusive cumulative sum) and ``total_<column>`` within each group.

    A plain window would sort each group in a single task. Instead, rows are evenly range-partitioned so that a large
    group spans many partitions, and each partition is prefixed with an offset row holding the sum of the preceding
    partitions. ``order`` must be unique within a group.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    keys = [*by, "_range"]

    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_sums_df = partitioned_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets_df = partition_sums_df.select(
        *keys,
        lit(True).alias("_opens"),
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        *[F.sum(name).over(full_window).alias(f"_total_{name}") for name in value_cols],
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_opens"), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = partitioned_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns,
        "_opens",
        *[
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in value_cols
        ],
        *[
            first(f"_total_{name}").over(running_window).alias(f"total_{name}")
            for name in value_cols
        ],
    )
    return totals_df.filter(col("_opens").isNull()).drop("_opens")


def preview(df: DataFrame, size: int = 5000, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``size`` rows. Pass ``order_by`` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(size)


def sample_for_review(
    df: DataFrame, key: str, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a deterministic random sample without replacement, numbered by ``sample_rank``. ``key`` must be unique.

    Only the key column is sampled. The sampled keys are pushed down as a scan filter, so wide columns such as image
    bytes are never sorted or shuffled, and are mostly not read at all.
    """
    ordered_keys_df = df.select(key).orderBy(seeded_digest(col(key), seed), key)
    sampled_keys = [row[key] for row in ordered_keys_df.take(size)]
    rank = array_position(
        lit(sampled_keys).cast(ArrayType(df.schema[key].dataType)), col(key)
    )
    return df.filter(col(key).isin(sampled_keys)).withColumn(
        "sample_rank", rank.cast("int")
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], size: int, rank_col: str
) -> DataFrame:
    """Return the top ``size`` rows per group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit within each task before the shuffle, so even large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)
