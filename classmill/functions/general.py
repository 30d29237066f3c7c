"""General-purpose column expressions shared across operators."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    crc32,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    get,
    isnan,
    lit,
    map_from_entries,
    md5,
    substring_index,
    try_element_at,
    unix_seconds,
    when,
)

_ENTRIES_PER_BUCKET = 64
_SECONDS_PER_DAY = 86_400


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions downstream.

    Catalyst inlines a projected expression into every filter that references it, and fuses adjacent projections into
    one method, which the JVM does not JIT-compile beyond 8 KB. A single-row generator acts as a barrier to both.
    """
    if not columns:
        return df
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )


def all_not_null(column_names: Sequence[str]) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this allows predicate pushdown and is cheap to plan."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names) or "true"
    )


def array_literal(value: Any, data_type: str) -> Column:
    """Build a constant-folded literal from a nested list, sent to the JVM in a single call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def map_lookup(mapping: Mapping[str, Any], key: Column, value_type: str) -> Column:
    """Look up a string key in ``mapping`` without a join, returning null if it is missing.

    Spark scans literals linearly, so large mappings are split into small hash buckets.
    """
    if len(mapping) <= _ENTRIES_PER_BUCKET:
        entries = [{"key": k, "value": v} for k, v in mapping.items()]
        lookup_map = map_from_entries(
            array_literal(entries, f"array<struct<key: string, value: {value_type}>>")
        )
        return try_element_at(lookup_map, key)
    num_buckets = 1 + len(mapping) // _ENTRIES_PER_BUCKET
    buckets: list[dict[str, Any]] = [{} for _ in range(num_buckets)]
    for k, v in mapping.items():
        buckets[zlib.crc32(k.encode()) % num_buckets][k] = v
    bucket_id = (crc32(key.cast("binary")) % num_buckets).cast("int")
    keys = get(
        array_literal([list(entries) for entries in buckets], "array<array<string>>"),
        bucket_id,
    )
    values = get(
        array_literal(
            [list(entries.values()) for entries in buckets],
            f"array<array<{value_type}>>",
        ),
        bucket_id,
    )
    return get(values, array_position(keys, key).cast("int") - 1)


def seeded_digest(key: Column, seed: int) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, a deterministic pseudo-random value for each key."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def base_name(path: Column) -> Column:
    """Return the path component after the last ``/``."""
    return substring_index(path, "/", -1)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, dashes and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return col(quoted(name))
