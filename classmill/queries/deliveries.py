"""Queries that validate incoming census CSV files: headers, column types and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.runtime import new_scratch_uri
from classmill.schemas import CENSUS_SCHEMA
from classmill.sources import csv_files
from classmill.sources.datasets import read_table, write_dataset

_FIELDS_SQL = r"""
list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1),
               lambda field: regexp_replace(trim(field, ' ' || chr(9)), '(?s)^"(.*)"$', '\1'))"""

_LINES_SQL = rf"""
SELECT *, {_FIELDS_SQL} AS fields
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
      FROM (SELECT file_path, regexp_split_to_array(content, '\r?\n') AS lines FROM census_files))
WHERE trim(line, ' ' || chr(9)) <> ''"""

_TYPE_MISMATCH_CASES_SQL = " ".join(
    f"""WHEN fields[{position}] <> '' AND NOT (regexp_full_match(fields[{position}], '[+-]?[0-9]+')
             AND try_cast(fields[{position}] AS {field.dataType.simpleString()}) IS NOT NULL) THEN '{field.name}'"""
    for position, field in enumerate(CENSUS_SCHEMA, start=1)
    if field.dataType.simpleString() != "string"
)

VALIDATED_LINES_SQL = f"""
SELECT file_path, line, fields,
       CASE WHEN len(fields) <> 16 THEN NULL {_TYPE_MISMATCH_CASES_SQL} END AS column_name,
       CASE WHEN len(fields) <> 16 THEN 'field_count' WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
FROM ({_LINES_SQL}) WHERE number > 1
"""


def census_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of lines that violate the census schema, with rejection reasons."""
    parsed = csv_files.parse_lines(
        csv_files.explode_delivery_lines(read_table(spark, data_dir, "census_files")),
        CENSUS_SCHEMA,
    )
    return write_dataset(
        csv_files.get_rejected_lines(parsed), new_scratch_uri(spark, "quarantine")
    )


CENSUS_CSV_REJECTS_SQL = f"SELECT file_path, line, reason, column_name FROM ({VALIDATED_LINES_SQL}) WHERE reason NOTNULL"


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's column names with ``-`` replaced by ``_``, flagging name collisions."""
    return csv_files.parse_headers(read_table(spark, data_dir, "census_files"))


NORMALIZE_COLUMN_NAMES_SQL = f"""
SELECT *, replace(raw_name, '-', '_') AS column_name,
       count(*) OVER (PARTITION BY file_path, replace(raw_name, '-', '_')) > 1 AS collides
FROM (SELECT file_path, (generate_subscripts(fields, 1) - 1)::INT AS position, unnest(fields) AS raw_name
      FROM ({_LINES_SQL}) WHERE number = 1)
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema across all CSV files, with row and null counts."""
    return csv_files.infer_schema(
        read_table(spark, data_dir, "census_files"), len(CENSUS_SCHEMA)
    )


INFER_CSV_SCHEMA_SQL = rf"""
WITH cells AS (
    SELECT generate_subscripts(fields, 1) - 1 AS position, unnest(fields) AS text
    FROM ({_LINES_SQL}) WHERE number > 1 AND len(fields) = 16),
types AS (
    SELECT position, count(*) AS row_count, count(*) FILTER (text = '') AS null_count,
           max(CASE WHEN text = '' THEN NULL
                    WHEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) NOTNULL THEN 1
                    WHEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) NOTNULL THEN 2
                    WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 3
                    ELSE 4 END) AS widest
    FROM cells GROUP BY position),
names AS (
    SELECT position, column_name FROM ({NORMALIZE_COLUMN_NAMES_SQL}) GROUP BY position, column_name
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, column_name) = 1)
SELECT position::INT AS position, column_name, ['int', 'bigint', 'double', 'string'][coalesce(widest, 4)] AS data_type,
       coalesce(row_count, 0) AS row_count, coalesce(null_count, 0) AS null_count
FROM range(16) AS places(position) LEFT JOIN names USING (position) LEFT JOIN types USING (position)
"""
