"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark SQL expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from classmill.functions.general import column
from classmill.llm.documents import row_digest, row_struct
from classmill.operators.joins import get_shuffle_partitions

# The algorithm's linear congruential generator multiplier, also split as high * 2^32 + low with |high|, |low| < 2^31.
_MULTIPLIER = 2862933555777941757
_HIGH = (_MULTIPLIER + 2**31) >> 32
_LOW = _MULTIPLIER - (_HIGH << 32)

# A key needs about ln(shards) jumps. The rare keys that exceed this limit fall back to a second, exhaustive loop.
_USUAL_JUMPS = 24


def assign_shards(rows: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous zero-based index in it, in pseudo-random order.

    The shard depends only on the key and the shard count. Adding a shard moves 1 / (n_shards + 1) of the rows, all to
    the new shard. Null keys are hashed like any other key, and duplicate rows get separate slots. Existing ``shard``
    or ``slot`` columns are replaced and all others are preserved. Empty input produces an empty result.

    To avoid numbering a whole shard in one task, shards are bucketed by a hash of the full row, which also spreads
    skewed keys. Prefix sums of the bucket counts give each bucket's starting slot. ``rows`` is scanned twice.
    """
    bucket_bits = max(
        1,
        math.ceil(
            math.log2(16 * get_shuffle_partitions(rows.sparkSession) / max(n_shards, 1))
        ),
    )
    sharded = rows.select(
        shard_for_key(column(key), n_shards).alias("shard"),
        row_struct(rows.drop("shard", "slot")),
    )
    hashed = sharded.withColumn("draw", row_digest(col("row")))
    bucketed = hashed.withColumn("cell", shiftright("draw", 64 - bucket_bits))

    # The offsets table has at most 32 rows per shuffle partition or two per shard, regardless of input size.
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", offset.alias("base"))
    )

    numbered = bucketed.withColumn(
        "place", row_number().over(Window.partitionBy("shard", "cell").orderBy("draw"))
    )
    return numbered.join(broadcast(bucket_offsets), ["shard", "cell"]).selectExpr(
        "row.*", "shard", "base + place - 1 AS slot"
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening the column type moves no rows."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Map a 64-bit seed to a bucket: the last value below ``n_shards`` in its increasing pseudo-random sequence."""
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")

    def next_bucket(state: Column) -> Column:
        return floor(
            (state["bucket"] + 1)
            * (float(2**31) / (shiftrightunsigned(state["random"], 33) + 1))
        )

    def build_state(rng_state: Column, bucket: Column) -> Column:
        return struct(
            _next_random(rng_state).alias("random"),
            bucket.cast("bigint").alias("bucket"),
        )

    def jump(state: Column, _: Column) -> Column:
        return when(
            next_bucket(state) < n_shards,
            build_state(state["random"], next_bucket(state)),
        ).otherwise(state)

    def finish(state: Column) -> Column:
        fallback_state = aggregate(
            sequence(state["bucket"], lit(n_shards)), state, jump
        )
        return (
            when(next_bucket(state) < n_shards, fallback_state)
            .otherwise(state)["bucket"]
            .cast("int")
        )

    return aggregate(
        sequence(lit(1), lit(min(n_shards, _USUAL_JUMPS))),
        build_state(seed, lit(0)),
        jump,
        finish,
    )


def _next_random(value: Column) -> Column:
    """Compute (value * multiplier + 1) mod 2^64 in 32-bit halves, since integer overflow is an error in ANSI mode."""

    def low_32_bits(number: Column) -> Column:
        return number.bitwiseAND(2**32 - 1)

    low = low_32_bits(value)
    high = shiftrightunsigned(value, 32)
    product = low * _LOW + 1
    upper = (
        shiftright(product, 32) + low_32_bits(high * _LOW) + low_32_bits(low * _HIGH)
    )
    return shiftleft(upper, 32).bitwiseOR(low_32_bits(product))
