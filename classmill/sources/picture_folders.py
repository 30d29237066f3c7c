"""Read directories of PNG files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from classmill.operators.pictures import Adjustment, decode_pictures, is_png_path
from classmill.sources.files import read_files


def read_png_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read the ``file_path`` and ``content`` of the ``.png`` files under a directory. Other files are not opened."""
    return read_files(spark, uri, is_png_path(col("file_path")))


def read_pictures(
    spark: SparkSession, uri: str, adjustments: Sequence[Adjustment] = ()
) -> DataFrame:
    """Decode each ``.png`` file under a directory into a row. Image columns are null for empty or corrupt files."""
    return decode_pictures(read_png_files(spark, uri), adjustments)
