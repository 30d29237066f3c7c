"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_SAMPLE_ROWS_PER_SALT = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to a ``lookup_df`` with few rows per key, salting hot keys. Neither side has to be small.

    With P shuffle partitions, only the P most frequent keys can exceed the average partition size. Their hashes are
    broadcast, their rows are salted, and their matches in ``lookup_df`` are replicated for each salt. The salt is a
    hash of the row's columns, so partitioning is deterministic across task retries.

    Counting keys takes an extra scan of ``skewed_df``, unless ``sizes`` provides the join keys and their ``count``.
    """
    num_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    key_hash = xxhash64(*join_keys)
    sizes = skewed_df.groupBy(*join_keys).count() if sizes is None else sizes
    frequent_keys_df = sizes.filter(col("count") > _SAMPLE_ROWS_PER_SALT).select(
        key_hash.alias("_key"), "count"
    )
    top_keys = (
        frequent_keys_df.orderBy(desc("count"), "_key")
        .limit(num_partitions)
        .groupBy("_key")
    )
    hot_keys_df = broadcast(
        top_keys.agg(
            least(
                ceil(F.max("count") / _SAMPLE_ROWS_PER_SALT), lit(num_partitions)
            ).alias("_salts")
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
        )

    salt = pmod(xxhash64(*skewed_df.columns), "_salts")
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_df = with_salt_count(skewed_df).select(
        *skewed_df.columns, salt.alias("_salt")
    )
    replicated_df = with_salt_count(lookup_df).select(
        *lookup_df.columns, exploded_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
