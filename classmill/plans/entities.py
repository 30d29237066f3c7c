"""Jobs that apply a call log to the keyed entity table and query it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classmill.operators.entities import (
    ENTITY_SCHEMA,
    KEY_COLUMNS,
    PROPERTIES,
    build_entities,
    call_outcomes,
    filter_entities,
    first_inserts,
    rejected_calls,
)
from classmill.sources.datasets import write_dataset
from classmill.sources.keyed_table import KeyedTable

# Lookups of up to this many keys are also pushed down to the scan as a filter.
_MAX_PUSHED_KEYS = 64


def entity_table(spark: SparkSession, uri: str) -> KeyedTable:
    """Return the entity table. Each entity stores its insert time and call id to resolve late-arriving inserts."""
    return KeyedTable(spark, uri, ENTITY_SCHEMA, first_inserts, ranged_by=KEY_COLUMNS)


def get_entities(table_uri: str, keys: DataFrame) -> DataFrame:
    """Return ``found`` and the properties for each distinct key with no null parts. Raises if the table is missing.

    Small lookups read only the parts of the table whose key range contains a requested key.
    """
    table = _require_entity_table(keys.sparkSession, table_uri)
    lookup_keys = keys.select(*KEY_COLUMNS).dropna().distinct()
    collected_keys = lookup_keys.take(_MAX_PUSHED_KEYS + 1)

    def apply_key_filter(df: DataFrame) -> DataFrame:
        if len(collected_keys) > _MAX_PUSHED_KEYS:
            return df
        predicates = [
            (col("partition_key") == partition_key) & (col("row_key") == row_key)
            for partition_key, row_key in collected_keys
        ]
        return df.filter(reduce(Column.__or__, predicates, lit(False)))

    joined = lookup_keys.join(table.read(apply_key_filter), KEY_COLUMNS, "left")
    return joined.select(
        *KEY_COLUMNS, col("call_id").isNotNull().alias("found"), *PROPERTIES
    )


def find_entities(
    spark: SparkSession, table_uri: str, property_name: str, value: str
) -> DataFrame:
    """Return the entities whose ``property_name`` equals ``value``. Raises if the table is missing."""
    if property_name not in PROPERTIES:
        raise ValueError(f"Unknown property {property_name!r}; use one of {PROPERTIES}")
    return filter_entities(
        _require_entity_table(spark, table_uri).read(),
        col(property_name) == value,
        PROPERTIES,
    )


def load_new_entities(calls: DataFrame, table_uri: str, rejects_uri: str) -> DataFrame:
    """Insert entities with new keys, write the remaining inserts as rejects, and return the updated table."""
    entities = _insert_new_keys(calls, table_uri)
    write_dataset(
        rejected_calls(call_outcomes(calls.filter(col("op") == "insert"), entities)),
        rejects_uri,
    )
    return entities


def apply_calls(calls: DataFrame, table_uri: str, output_uri: str) -> DataFrame:
    """Process all inserts and gets as if run in call order. Writes the ``outcomes`` and ``refused`` tables."""
    outcomes = write_dataset(
        call_outcomes(calls, _insert_new_keys(calls, table_uri)),
        f"{output_uri}/outcomes",
    )
    write_dataset(rejected_calls(outcomes), f"{output_uri}/refused")
    return outcomes


def _require_entity_table(spark: SparkSession, uri: str) -> KeyedTable:
    table = entity_table(spark, uri)
    if not table.exists():
        raise FileNotFoundError(f"No keyed table at {uri}")
    return table


def _insert_new_keys(calls: DataFrame, table_uri: str) -> DataFrame:
    """Run an insert-only merge. Existing entities are never updated, regardless of call timestamps.

    The batch is deduplicated to one insert per key before the join, so hot keys do not cause skew.
    """
    table = entity_table(calls.sparkSession, table_uri)
    table.merge(build_entities(calls).join(table.read(), KEY_COLUMNS, "left_anti"))
    return table.read()
