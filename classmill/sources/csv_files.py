"""Read CSV deliveries, parse their lines against a schema, and infer a schema from them.

A *delivery* is a row with ``file_path`` and ``content``. A *line* is a row with ``file_path`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    get,
    left,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from classmill.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_blank,
    split_csv_line,
    normal_name,
    cast_field,
)
from classmill.functions.general import (
    column,
    with_columns_evaluated_once,
    array_literal,
    quoted,
)
from classmill.operators.tables import normalize_columns
from classmill.runtime import new_scratch_uri, ensure_parallelism
from classmill.sources.datasets import has_quoted_line_breaks
from classmill.sources.hidden_files import (
    expose_hidden_files,
    is_hidden,
    original_path,
    relative_scan_path,
)

# Inferred types, from the narrowest to the widest.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]

# Files up to this size are read as a single value and split into lines with a SQL expression.
_WHOLE_FILE_BYTES = 4 * 2**20


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read the data lines of all CSV files under a directory, regardless of file name, with their relative paths.

    The first line of each file is skipped as its header. Large files are split across tasks.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_small = col("_metadata.file_size") <= min(_WHOLE_FILE_BYTES, max_partition_bytes)

    def read_directory_lines(dir_uri: str) -> DataFrame:
        small_files = spark.read.text(
            dir_uri, wholetext=True, recursiveFileLookup=True
        ).filter(is_small)
        file_contents = small_files.select(
            relative_scan_path(spark, dir_uri).alias("file_path"), "value"
        )
        numbered_lines = file_contents.select(
            "file_path", posexplode(split("value", "\n")).alias("number", "value")
        )
        lines = numbered_lines.filter(col("number") > 0).drop("number")
        all_files = spark.read.format("binaryFile").load(
            dir_uri, recursiveFileLookup=True
        )
        if all_files.filter(~is_small).isEmpty():
            return lines
        return lines.unionByName(
            _read_splittable_lines(spark, spark.read, dir_uri, ~is_small)
        )

    copies_uri = new_scratch_uri(spark, "exposed")
    return _extract_data_lines(
        read_directory_lines(uri),
        (
            read_directory_lines(copies_uri)
            if expose_hidden_files(spark, uri, copies_uri)
            else None
        ),
    )


def read_lines_stream(
    spark: SparkSession, reader: DataStreamReader, uri: str, copies_uri: str
) -> DataFrame:
    """Stream CSV data lines from a directory and from the copies that ``expose_hidden_files`` makes for it."""
    return _extract_data_lines(
        *(
            _read_splittable_lines(spark, reader, dir_uri, lit(True))
            for dir_uri in (uri, copies_uri)
        )
    )


def _extract_data_lines(
    source_lines: DataFrame, copied_lines: DataFrame | None
) -> DataFrame:
    path, value = col("file_path"), col("value")
    lines = source_lines.filter(~is_hidden(path))
    if copied_lines is not None:
        lines = lines.unionByName(
            copied_lines.withColumn("file_path", original_path(path))
        )
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return lines.select(path, line.alias("line")).filter(~is_blank(col("line")))


def _read_splittable_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    uri: str,
    predicate: Column,
) -> DataFrame:
    """Read files of any size as lines, skipping the first line of each file.

    No splittable source provides line numbers, and the CSV source would treat a record as the header if the first
    line is blank. Instead, a UDF flags the start of each file's first block. It receives only one integer per line,
    so the text stays in the JVM.
    """
    lines = (
        reader.options(lineSep="\n", recursiveFileLookup=True)
        .text(uri)
        .filter(predicate)
    )
    first_block_id = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    ).otherwise(0)
    is_header = arrow_udf(_flag_block_starts, "boolean").asNondeterministic()(
        first_block_id
    )
    return lines.filter(~is_header).select(
        relative_scan_path(spark, uri).alias("file_path"), "value"
    )


def _flag_block_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous_id = np.zeros(1, np.int64)
    for batch in batches:
        block_ids = np.concatenate([previous_id, batch.to_numpy()])
        previous_id = block_ids[-1:]
        yield pa.array((block_ids[1:] != block_ids[:-1]) & (block_ids[1:] != 0))


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery's ``content`` into data lines, skipping the header and blank lines."""
    lines = deliveries.select(
        "file_path", posexplode(split("content", r"\r?\n")).alias("number", "line")
    )
    return ensure_parallelism(
        lines.filter((col("number") > 0) & ~is_blank(col("line"))).drop("number")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into typed columns by position and flag validation errors.

    ``reason`` is null for a valid line, 'field_count' if it has too few or too many fields, and 'bad_number' if a
    field cannot be cast to its type; ``column_name`` then names the first such field. Only invalid lines keep their
    raw text.
    """
    raw_values = {
        name: get("_fields", index) for index, name in enumerate(schema.names)
    }
    numeric_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    split_df = with_columns_evaluated_once(
        lines, {"_fields": split_csv_line(col("line"))}
    )
    typed_df = with_columns_evaluated_once(
        split_df,
        {
            field.name: cast_field(raw_values[field.name], field.dataType)
            for field in numeric_fields
        },
    )

    field_count_matches = array_size("_fields") == len(schema)
    cast_failures = [
        when(
            raw_values[field.name].isNotNull() & column(field.name).isNull(), field.name
        )
        for field in numeric_fields
    ]
    validated_df = with_columns_evaluated_once(
        typed_df,
        {
            "column_name": when(
                field_count_matches, coalesce(*cast_failures, lit(None).cast("string"))
            )
        },
    )
    reason = when(~field_count_matches, "field_count").when(
        col("column_name").isNotNull(), "bad_number"
    )
    return validated_df.select(
        "file_path",
        *[
            (
                quoted(field.name)
                if field in numeric_fields
                else raw_values[field.name].alias(field.name)
            )
            for field in schema
        ],
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
        "column_name",
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and typed values of valid lines, with normalised column names."""
    return normalize_columns(
        parsed_df.filter(col("reason").isNull()).drop("line", "reason", "column_name")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_path", "line", "reason", "column_name"
    )


def read_csv(
    spark: SparkSession, uri: str, schema: StructType | None = None
) -> DataFrame:
    """Read whitespace-padded CSV files with a header and normalise the column names.

    With a ``schema``, fields are mapped by position, invalid lines are dropped and each row includes its
    ``file_path``. Without one, Spark takes names from the header and infers types in an extra pass.
    """
    if schema is not None:
        return get_valid_records(parse_lines(read_lines(spark, uri), schema))
    return read_by_header(spark, uri, inferSchema=True)


def read_by_header(spark: SparkSession, uri: str, **options: object) -> DataFrame:
    """Read the columns named in the CSV header, as strings unless the CSV reader ``options`` specify otherwise."""
    copies_uri = new_scratch_uri(spark, "exposed")
    input_uris = (
        [uri, copies_uri] if expose_hidden_files(spark, uri, copies_uri) else [uri]
    )
    trim_options = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
    format_options = {
        "header": True,
        "escape": '"',
        "multiLine": has_quoted_line_breaks(spark, input_uris),
    }
    return normalize_columns(
        spark.read.csv(
            input_uris,
            recursiveFileLookup=True,
            **trim_options,
            **format_options,
            **options,
        )
    )


def parse_headers(deliveries: DataFrame) -> DataFrame:
    """Return each header field's ``raw_name`` and ``column_name``; ``collides`` flags duplicate names in a file."""
    header = regexp_extract("content", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
    headers = with_columns_evaluated_once(deliveries, {"header": header}).filter(
        ~is_blank(col("header"))
    )
    raw_names = transform(
        split_csv_line(col("header")), lambda field: coalesce(field, lit(""))
    )
    names_df = headers.select("file_path", raw_names.alias("raw")).withColumn(
        "normal", transform("raw", normal_name)
    )
    normalized_name = normal_name(col("raw_name"))
    return names_df.select(
        "file_path", "normal", posexplode_outer("raw").alias("position", "raw_name")
    ).select(
        "file_path",
        "position",
        "raw_name",
        normalized_name.alias("column_name"),
        (
            array_size("normal") - array_size(array_remove("normal", normalized_name))
            > 1
        ).alias("collides"),
    )


def infer_schema(deliveries: DataFrame, width: int) -> DataFrame:
    """Infer a single schema for all deliveries from the lines with exactly ``width`` fields.

    For each position, return the most frequent header name, the narrowest type that fits all values, and the row
    and null counts.
    """
    split_df = with_columns_evaluated_once(
        explode_delivery_lines(deliveries), {"fields": split_csv_line(col("line"))}
    )
    fields = split_df.filter(array_size("fields") == width).select(
        posexplode("fields").alias("position", "text")
    )
    column_stats = fields.groupBy("position").agg(
        F.max(_narrowest_type(col("text"))).alias("type"),
        count("*").alias("rows"),
        count("text").alias("filled"),
    )
    name_counts = parse_headers(deliveries).groupBy("position", "column_name").count()
    most_frequent = min_by("column_name", struct(-col("count"), "column_name"))
    column_names = name_counts.groupBy("position").agg(most_frequent.alias("name"))
    positions = deliveries.sparkSession.range(width, numPartitions=1).select(
        col("id").cast("int").alias("position")
    )
    joined_df = positions.join(column_names, "position", "left").join(
        column_stats, "position", "left"
    )
    return joined_df.fillna(
        {"type": len(_INFERRED_TYPES) - 1, "rows": 0, "filled": 0}
    ).select(
        "position",
        col("name").alias("column_name"),
        get(array_literal(_INFERRED_TYPES, "array<string>"), "type").alias("data_type"),
        col("rows").alias("row_count"),
        (col("rows") - col("filled")).alias("null_count"),
    )


def _narrowest_type(text: Column) -> Column:
    """Return the index in ``_INFERRED_TYPES`` of the narrowest type that fits a value, or null for null input."""
    integer_type_index = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(text.rlike(INTEGER_PATTERN), integer_type_index)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )
