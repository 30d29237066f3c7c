"""Column expressions for parsing CSV lines with whitespace-padded fields.

Spark's CSV source flags malformed lines but does not report why. These expressions let callers keep the raw line
alongside its parsed fields and field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_PADDING = " \t"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(_PADDING)) == ""


def split_csv_line(line: Column) -> Column:
    """Split on commas outside double quotes, stripping padding and enclosing quotes. Empty fields become null."""
    # Most lines have no quotes or tabs and can use the fast path, which costs half as much.
    fast_path = transform(split(line, ","), lambda raw: nullif(trim(raw), lit("")))
    slow_path = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1), _clean_field
    )
    return when(line.contains('"') | line.contains("\t"), slow_path).otherwise(
        fast_path
    )


def _clean_field(raw: Column) -> Column:
    return nullif(
        regexp_replace(btrim(raw, lit(_PADDING)), r'(?s)\A"(.*)"\z', "$1"), lit("")
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, (IntegralType, FractionalType)):
        field = when(
            field.rlike(
                INTEGER_PATTERN
                if isinstance(data_type, IntegralType)
                else DECIMAL_PATTERN
            ),
            field,
        )
    return field.try_cast(data_type)


def normal_name(name: Column) -> Column:
    """Normalise a header name by replacing ``-`` with ``_``."""
    return translate(name, "-", "_")
