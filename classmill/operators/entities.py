"""A keyed entity table built from a call log.

Each call has ``call_id``, ``called_at``, ``op`` ('insert' or 'get'), a composite key and the entity properties. Rows
with the same ``call_id`` are duplicates. The first insert for each key is kept, ordered by timestamp and then by ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, struct, when

from classmill.operators.joins import skew_join
from classmill.operators.ordering import first_per_key

KEY_COLUMNS = ["partition_key", "row_key"]
CALL_ORDER = ["called_at", "call_id"]
PROPERTIES = ["text", "color", "price"]

ENTITY_SCHEMA = "partition_key string, row_key string, text string, color string, price string, call_id bigint, called_at timestamp"


def valid_inserts(calls_df: DataFrame) -> DataFrame:
    """Return the inserts with no null key columns, projected to ``ENTITY_SCHEMA``."""
    return calls_df.filter((col("op") == "insert") & _has_key()).select(
        *KEY_COLUMNS, *PROPERTIES, "call_id", "called_at"
    )


def first_inserts(inserts: DataFrame) -> DataFrame:
    """Deduplicate inserts, keeping the earliest for each key."""
    return first_per_key(inserts, KEY_COLUMNS, CALL_ORDER)


def build_entities(calls_df: DataFrame) -> DataFrame:
    """Return the entities that result from applying a call log to an empty table."""
    return first_inserts(valid_inserts(calls_df))


def filter_entities(
    entities_df: DataFrame, condition: Column, properties: Sequence[str]
) -> DataFrame:
    """Return the keys and selected properties of entities matching ``condition``, across all partition keys."""
    return entities_df.filter(condition).select(*KEY_COLUMNS, *properties)


def lookup_entities(entities_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the entities requested by 'get' calls, with a ``lookups`` count aggregated before the join."""
    gets_df = calls_df.filter((col("op") == "get") & _has_key())
    lookup_counts_df = gets_df.groupBy(*KEY_COLUMNS).agg(
        count_distinct("call_id").alias("lookups")
    )
    return entities_df.join(lookup_counts_df, KEY_COLUMNS).select(
        *KEY_COLUMNS, *PROPERTIES, "lookups"
    )


def call_outcomes(calls_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Return each call's outcome under sequential execution, given the final table state ``entities_df``.

    Entities are immutable, so comparing each call with its key's first insert avoids replaying the log. The
    ``outcome`` is 'bad_key', 'inserted', 'conflict', 'found' (with the stored properties) or 'not_found'. Hot keys
    are salted to avoid join skew.
    """
    key_counts_df = calls_df.groupBy(*KEY_COLUMNS).count()
    calls_df = (
        calls_df.filter(col("op").isin("insert", "get"))
        .select(*CALL_ORDER, "op", *KEY_COLUMNS)
        .distinct()
    )
    stored_df = entities_df.select(
        *KEY_COLUMNS, struct(*CALL_ORDER).alias("winner"), *PROPERTIES
    )
    is_insert = col("op") == "insert"
    outcome = (
        when(~_has_key(), "bad_key")
        .when(is_insert & (col("call_id") == col("winner.call_id")), "inserted")
        .when(is_insert, "conflict")
        .when(col("winner") < struct(*CALL_ORDER), "found")
        .otherwise("not_found")
    )
    property_cols = [
        when(col("outcome") == "found", col(name)).alias(name) for name in PROPERTIES
    ]
    outcomes_df = skew_join(
        calls_df, stored_df, KEY_COLUMNS, "left", key_counts_df
    ).withColumn("outcome", outcome)
    return outcomes_df.select(*calls_df.columns, "outcome", *property_cols)


def rejected_calls(outcomes_df: DataFrame) -> DataFrame:
    """Return the calls rejected for an incomplete key or a key conflict, with the rejection ``reason``."""
    rejected_df = outcomes_df.filter(col("outcome").isin("bad_key", "conflict"))
    return rejected_df.select(
        "call_id", "called_at", "op", *KEY_COLUMNS, col("outcome").alias("reason")
    )


def _has_key() -> Column:
    return col("partition_key").isNotNull() & col("row_key").isNotNull()
