"""Train/test splitting. Each split function adds a ``split`` column without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count_if,
    get,
    lit,
    rand,
    substring,
    xxhash64,
)

from classmill.functions.general import seeded_digest
from classmill.schemas import SEED, SPLITS, TRAIN_FRACTION

_NUM_BUCKETS = 10_000


def split_by_key(
    df: DataFrame,
    key_col: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split by an MD5 hash of the key, so assignments are stable as data grows and reproducible in any SQL engine."""
    key_hash = conv(substring(seeded_digest(col(key_col), seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return _with_split(
        df, key_hash % _NUM_BUCKETS < round(train_fraction * _NUM_BUCKETS)
    )


def split_random(
    df: DataFrame,
    key_col: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split by a seeded random value per row.

    With ``key_col``, the value is a hash of the key, so task retries are deterministic regardless of row order. Without
    it, the value depends on row position; checkpoint the result if the input comes from a shuffle.
    """
    if key_col is None:
        return _with_split(df, rand(seed) < train_fraction)
    return _with_split(
        df, xxhash64(lit(seed), key_col) / 2.0**64 + 0.5 < train_fraction
    )


def split_by_ordinal(
    df: DataFrame, ordinal_col: str, last_train_ordinal: int
) -> DataFrame:
    """Assign ordinals up to ``last_train_ordinal`` to train and the rest to test. A null ordinal gives a null split."""
    return _with_split(df, col(ordinal_col) <= last_train_ordinal)


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the train split."""
    return df.filter(col("split") == "train")


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == "test")


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count of each split."""
    return (
        df.agg(*[count_if(col("split") == split).alias(split) for split in SPLITS])
        .first()
        .asDict()
    )


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn(
        "split", get(array(lit("test"), lit("train")), is_train.cast("int"))
    )
