"""Read and write datasets on shared storage by URI. Credentials come from the session and are never handled here."""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from classmill.runtime import create_local_dataframe
from classmill.schemas import TABLE_SCHEMAS
from classmill.sources.folders import has_data, glob_uris

# Per-format options for a lossless round trip. In CSV, a null is an empty field and an empty string is "".
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}

# Matches any number of complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?>\s*+"(?:[^"]++|"")*+"|(?!\s*+"))[^,]*+,)*+\s*+"(?:[^"]++|"")*+\z'
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_dataset(
    spark: SparkSession,
    uri: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a dataset. Raises if the format is unknown or nothing exists at ``uri``.

    CSV files are split across tasks unless values contain line breaks. ``multi_line`` specifies whether they do; if
    omitted, this is detected with an extra parallel scan.
    """
    reader = spark.read.format(file_format).options(**_get_format_options(file_format))
    if not glob_uris(spark, uri):
        raise FileNotFoundError(f"No dataset at {uri}")
    if file_format == "csv":
        multi_line = (
            has_quoted_line_breaks(spark, [uri]) if multi_line is None else multi_line
        )
        # Spark reads empty fields and text equal to nullValue (default "") as null, so use a value that never occurs.
        reader = reader.options(
            nullValue=uuid.uuid4().hex, inferSchema=schema is None, multiLine=multi_line
        )
    return (reader if schema is None else reader.schema(schema)).load(uri)


def has_quoted_line_breaks(spark: SparkSession, uris: Sequence[str]) -> bool:
    """Return whether any of the CSV files has a quoted field that spans multiple lines."""
    line = col("value")
    lines = spark.read.text(list(uris), recursiveFileLookup=True)
    return not lines.filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).isEmpty()


def read_if_present(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table, or return an empty DataFrame if it has not been written yet."""
    if not has_data(spark, uri):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(uri).select(*StructType.fromDDL(schema).names)
    )


def read_splits(
    spark: SparkSession,
    uris: Mapping[str, str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a pre-split dataset from one URI per split, adding a ``split`` column."""
    split_dfs = [
        read_dataset(spark, uri, file_format, schema).withColumn("split", lit(name))
        for name, uri in uris.items()
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def write_dataset(df: DataFrame, uri: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the dataset at ``uri`` and read it back."""
    df.write.format(file_format).options(**_get_format_options(file_format)).mode(
        "overwrite"
    ).save(uri)
    return read_dataset(df.sparkSession, uri, file_format, df.schema)


def append_dataset(df: DataFrame, uri: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table.

    By default, all jobs stage their files under attempt 0, so a commit would also publish files left by a killed
    job. Each write uses a random attempt ID to avoid this.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.mode("append").partitionBy(*partition_by).parquet(uri)


def publish_by_split(df: DataFrame, uri: str) -> DataFrame:
    """Overwrite the entire dataset at ``uri``, partitioned by ``split``, and read it back.

    There are few splits, so every task can write to all partitions and no shuffle is needed.
    """
    df.write.option("partitionOverwriteMode", "static").mode("overwrite").partitionBy(
        "split"
    ).parquet(uri)
    # Partition paths cannot distinguish an empty string from null. Splits are never null, so restore the empty string.
    return (
        read_dataset(df.sparkSession, uri, schema=df.schema)
        .fillna({"split": ""})
        .select(*df.columns)
    )


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {sorted(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]
