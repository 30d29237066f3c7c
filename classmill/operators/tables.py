"""Table profiling, column name normalization and label encoding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    get,
    lit,
    posexplode,
    raise_error,
)

from classmill.functions.general import all_not_null, column, array_literal
from classmill.functions.predictions import class_index


def describe_table(df: DataFrame) -> DataFrame:
    """Profile a table in one scan: one row per column with its position, type, null count and the table dimensions."""
    non_null_counts = array(*[F.count(column(name)) for name in df.columns])
    totals = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    position = col("position")
    return totals.select(
        "row_count", posexplode("filled").alias("position", "filled")
    ).select(
        get(array_literal(df.columns, "array<string>"), position).alias("column_name"),
        position,
        get(
            array_literal([data_type for _, data_type in df.dtypes], "array<string>"),
            position,
        ).alias("data_type"),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
        (col("row_count") - col("filled")).alias("null_count"),
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace ``-`` with ``_`` in every column name. Raises if the resulting names collide."""
    names = [name.replace("-", "_") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names collide after replacing '-' with '_': {duplicates}"
        )
    return df.withColumnsRenamed(
        {old: new for old, new in zip(df.columns, names) if old != new}
    )


def prepare_labelled_rows(
    df: DataFrame, class_col: str, classes: Sequence[str]
) -> DataFrame:
    """Keep rows with no nulls whose class exactly matches one of ``classes``, and add the class index as ``label``."""
    valid_rows = df.filter(all_not_null(df.columns) & col(class_col).isin(*classes))
    return valid_rows.withColumn("label", class_index(col(class_col), classes))


def encode_classes(
    df: DataFrame, class_col: str, classes: Sequence[str], strict: bool = True
) -> DataFrame:
    """Add the class index as ``label``. An unknown class fails the job, or gives null if not ``strict``."""
    label = class_index(col(class_col), classes)
    if strict:
        label = coalesce(
            label, raise_error(format_string("Unknown class: %s", col(class_col)))
        )
    return df.withColumn("label", label)
