"""Queries over the vehicle entity table, keyed by partition key and row key."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classmill.operators import entities
from classmill.operators.entities import KEY_COLUMNS, PROPERTIES
from classmill.plans.entities import (
    apply_calls,
    entity_table,
    find_entities,
    get_entities,
    load_new_entities,
)
from classmill.runtime import new_scratch_uri
from classmill.sources.datasets import read_table

# Calls before this cutoff form the initial load; the rest form the incremental load.
NEW_LOAD_START = datetime(2024, 3, 1, tzinfo=UTC)

ENTITIES_SQL = """
SELECT partition_key, row_key, text, color, price, call_id, called_at
FROM entity_calls WHERE op = 'insert' AND partition_key IS NOT NULL AND row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_key, row_key ORDER BY called_at, call_id) = 1
"""


def _read_entity_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_calls")


def insert_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the March incremental load into the table and return all entities, flagging newly inserted ones."""
    calls = _read_entity_calls(spark, data_dir)
    scratch_uri = new_scratch_uri(spark, "entities")
    is_new = col("called_at") >= NEW_LOAD_START
    load_new_entities(
        calls.filter(~is_new),
        f"{scratch_uri}/table",
        f"{scratch_uri}/rejects/load=existing",
    )
    merged = load_new_entities(
        calls.filter(is_new), f"{scratch_uri}/table", f"{scratch_uri}/rejects/load=new"
    )
    return merged.select(*KEY_COLUMNS, *PROPERTIES, "call_id", is_new.alias("is_new"))


INSERT_ENTITIES_SQL = f"""
SELECT * EXCLUDE (called_at), called_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AS is_new FROM ({ENTITIES_SQL})
"""


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity that was looked up by key, with its lookup count."""
    calls = _read_entity_calls(spark, data_dir)
    return entities.lookup_entities(entities.build_entities(calls), calls)


LOOKUP_ENTITIES_SQL = f"""
SELECT partition_key, row_key, stored.text, stored.color, stored.price, count(DISTINCT calls.call_id) AS lookups
FROM ({ENTITIES_SQL}) AS stored JOIN entity_calls AS calls USING (partition_key, row_key)
WHERE op = 'get' GROUP BY ALL
"""


def filter_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and text of entities whose price is exactly '5'."""
    return entities.filter_entities(
        entities.build_entities(_read_entity_calls(spark, data_dir)),
        col("price") == "5",
        ["text"],
    )


FILTER_ENTITIES_SQL = (
    f"SELECT partition_key, row_key, text FROM ({ENTITIES_SQL}) WHERE price = '5'"
)


def entity_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all insert and get calls against an empty table and return the outcome of each."""
    scratch_uri = new_scratch_uri(spark, "entities")
    outcomes = apply_calls(
        _read_entity_calls(spark, data_dir), f"{scratch_uri}/table", scratch_uri
    )
    return outcomes.select("call_id", "op", "outcome", *PROPERTIES)


ENTITY_TABLE_JOB_SQL = """
WITH ordered AS (
    SELECT call_id, op, partition_key IS NULL OR row_key IS NULL AS keyless,
           first_value(CASE WHEN op = 'insert' THEN {'text': text, 'color': color, 'price': price} END IGNORE NULLS)
           OVER (PARTITION BY partition_key, row_key ORDER BY called_at, call_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM (SELECT DISTINCT * FROM entity_calls WHERE op IN ('insert', 'get')))
SELECT call_id, op,
       CASE WHEN keyless THEN 'bad_key'
            WHEN op = 'insert' THEN if(held IS NULL, 'inserted', 'conflict')
            ELSE if(held IS NULL, 'not_found', 'found') END AS outcome,
       if(outcome = 'found', held.text, NULL) AS text,
       if(outcome = 'found', held.color, NULL) AS color,
       if(outcome = 'found', held.price, NULL) AS price
FROM ordered
"""


def query_stored_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every requested key and filter on price '5', serving both queries from the persisted table only."""
    calls = _read_entity_calls(spark, data_dir)
    table_uri = new_scratch_uri(spark, "entities")
    entity_table(spark, table_uri).merge(entities.valid_inserts(calls))
    lookup_results = get_entities(table_uri, calls.filter(col("op") == "get")).select(
        lit("get").alias("request"), "*"
    )
    filter_results = find_entities(spark, table_uri, "price", "5").withColumns(
        {"request": lit("filter"), "found": lit(True)}
    )
    return lookup_results.unionByName(filter_results)


QUERY_STORED_ENTITIES_SQL = f"""
WITH stored AS ({ENTITIES_SQL})
SELECT 'get' AS request, partition_key, row_key, call_id IS NOT NULL AS found, text, color, price
FROM (SELECT DISTINCT partition_key, row_key FROM entity_calls WHERE op = 'get')
LEFT JOIN stored USING (partition_key, row_key) WHERE partition_key IS NOT NULL AND row_key IS NOT NULL
UNION ALL
SELECT 'filter', partition_key, row_key, true, text, color, price FROM stored WHERE price = '5'
"""
