"""Handle files that Spark's readers silently skip because a path component starts with ``_`` or ``.``.

These files are copied to another directory under non-hidden names so that they can be read normally.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, replace, substr, url_decode, when

from classmill.functions.batches import BATCH_BYTES
from classmill.functions.general import base_name
from classmill.runtime import create_local_dataframe
from classmill.sources.files import (
    iter_file_openers,
    locate_files,
    get_arrow_filesystem,
    resolve_arrow_uri,
)
from classmill.sources.folders import exists, is_file, qualify_uri, size_in_bytes

# Non-data files left by writers: success markers, uncommitted output and checksums.
_MARKER_PATTERN = r"(\A|/)(_SUCCESS\z|_temporary/|\.[^/]*\.crc\z)|\._COPYING_\z"


def is_hidden(path: Column) -> Column:
    """Return whether any component of a relative path starts with ``_`` or ``.``."""
    prefixed_path = concat(lit("/"), path)
    return prefixed_path.contains("/_") | prefixed_path.contains("/.")


def relative_scan_path(spark: SparkSession, uri: str) -> Column:
    """Return the path of each row's source file relative to the scanned directory."""
    path = col("_metadata.file_path")
    root = qualify_uri(spark, uri).rstrip("/") + "/"
    relative_path = when(
        path.startswith(root), substr(path, lit(len(root) + 1))
    ).otherwise(base_name(path))
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def expose_hidden_files(spark: SparkSession, uri: str, copies_uri: str) -> bool:
    """Copy hidden files under ``uri`` to ``copies_uri``, skipping existing copies, and return whether any were found.

    Marker files are not data and are excluded. Each component of a copy's path is prefixed with ``x``. The search is
    skipped if visible files account for the directory's total size, as they usually do. Glob patterns are left to
    Spark.
    """
    if not exists(spark, uri):
        return False
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uri)
    )
    visible_bytes = (
        listing.filter(~is_hidden(relative_scan_path(spark, uri)))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )
    if visible_bytes == size_in_bytes(spark, uri):
        return False
    if is_file(spark, uri):
        row = {
            "file_path": posixpath.basename(uri),
            "folder": posixpath.dirname(resolve_arrow_uri(spark, uri)),
        }
        hidden_files = create_local_dataframe(
            spark, [row], "file_path string, folder string"
        )
    else:
        path = col("file_path")
        hidden_files = locate_files(
            spark,
            uri,
            is_hidden(path) & ~path.rlike(_MARKER_PATTERN) & (col("size_bytes") > 0),
        )
    return (
        hidden_files.mapInArrow(
            partial(_copy_files, resolve_arrow_uri(spark, copies_uri)),
            hidden_files.schema,
        ).count()
        > 0
    )


def original_path(copy_path: Column) -> Column:
    """Recover a file's original relative path from the path of its copy."""
    return substr(replace(copy_path, lit("/x"), lit("/")), lit(2))


def _copy_files(
    copies_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = get_arrow_filesystem(copies_uri)
    for batch in batches:
        for path, open_file in iter_file_openers([batch]):
            final_path = root + "x" + path.replace("/", "/x")
            temp_path = f"{root}.{uuid.uuid4().hex}"
            if not filesystem.get_file_info(final_path).is_file:
                filesystem.create_dir(posixpath.dirname(final_path))
                with open_file() as source, filesystem.open_output_stream(
                    temp_path
                ) as target:
                    shutil.copyfileobj(source, target, BATCH_BYTES)
                filesystem.move(temp_path, final_path)
        yield batch
