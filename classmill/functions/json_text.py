"""Strict, type-preserving JSON parsing on the JVM.

With a string schema, ``from_json`` returns the same result for the number 5 and the string "5", but scorers need to
distinguish them. The variant type can, but costs twice as much per record. Instead, a space is inserted after every
unescaped quote before parsing: after a closing quote it is ignored, and after an opening quote it is a string *marker*.

In this module, a *value* is a JSON value in that encoding: the marker followed by the contents for a string, SQL null
for JSON null, or the marked JSON text for any other type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    unbase64,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

_MARKER = " "
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into its values, returning null for any other input."""
    return _parse_strict(text, "array<string>")


def parse_json_document(text: Column) -> Column:
    """Parse a JSON document into a value, returning null for invalid JSON."""
    return _parse_strict(text, "string")


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value, rejecting trailing content.

    Spark ignores anything after the first value, so the input is wrapped as ``[<text>, [<hash of text>]]``. The hash
    is a sentinel that ends up as the second element only if there is no trailing content.
    """
    marked = replace(
        replace(text, lit('"'), lit(f'"{_MARKER}')), lit(f'\\"{_MARKER}'), lit('\\"')
    )
    sentinel = concat(lit("["), xxhash64(text).cast("string"), lit("]"))
    parsed = from_json(
        concat(lit("["), marked, lit(","), sentinel, lit("]")),
        f"array<{data_type}>",
        _JSON_OPTIONS,
    )
    return transform(
        array(parsed),
        lambda pair: when(get(pair, 1).cast("string") == sentinel, get(pair, 0)),
    )[0]


def extract_object_fields(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object as a struct, or null for non-objects. Duplicate keys use the last value."""
    marked_schema, output_schema = (
        StructType([StructField(prefix + key, StringType()) for key in keys])
        for prefix in (_MARKER, "")
    )
    return when(
        value.startswith("{"),
        from_json(value, marked_schema, _JSON_OPTIONS).cast(output_schema),
    )


def as_text(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return when(value.startswith(_MARKER), substr(value, lit(len(_MARKER) + 1)))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including quoted numbers and booleans."""
    return when(~value.startswith(_MARKER), value.try_cast("double"))


def to_json_text(value: Column) -> Column:
    """Serialise a value back to JSON, removing the string markers."""
    quoted = btrim(to_json(array(as_text(value))), lit("[]"))
    unmarked = regexp_replace(value, rf'"(?<!\\"){_MARKER}', '"')
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_MARKER), quoted)
        .otherwise(unmarked)
    )


def from_base64(text: Column) -> Column:
    """Decode standard padded base64, ignoring line breaks. Return null for any other input."""
    stripped = replace(replace(text, lit("\n")), lit("\r"))
    return when(
        (octet_length(stripped) % 4 == 0) & stripped.rlike(_BASE64_PATTERN),
        unbase64(stripped),
    )


def build_response_json(result: Column) -> Column:
    """Build the JSON response body ``{"result": ...}``."""
    return to_json(struct(result.alias("result")))
