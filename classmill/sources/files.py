"""List, read and write whole files on the executors.

Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``, holds the full listing in one
process, and cannot write. An image store cannot work with these limitations, so tasks access files through Arrow
filesystems, which take their credentials from the executor environment.

A *files* DataFrame has a ``file_path`` column and either the file's ``content`` or the URI of the ``folder`` that the
path is relative to. The second form supports files of any size.
"""

from __future__ import annotations

import math
import os
import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from classmill.functions.batches import to_record_batches
from classmill.runtime import checkpoint, create_local_dataframe
from classmill.sources.folders import exists, qualify_uri

_ENTRY_SCHEMA = pa.schema(
    {"file_path": pa.string(), "is_folder": pa.bool_(), "size_bytes": pa.int64()}
)
_FILE_SCHEMA = pa.schema({"file_path": pa.string(), "content": pa.binary()})

# Target input size per task. Opening a file has an estimated cost of 64 KB.
BYTES_PER_TASK = 128 * 2**20
OPEN_COST_BYTES = 64 * 2**10


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """Recursively list the relative ``file_path`` and ``size_bytes`` of all files under a directory.

    The traversal is breadth-first, with one job per level and directories distributed across tasks. Each level is
    checkpointed so that all downstream steps see the same listing.
    """
    if not exists(spark, uri):
        raise FileNotFoundError(f"No folder at {uri}")
    list_dirs = partial(_list_folders, resolve_arrow_uri(spark, uri))
    pending_dirs = create_local_dataframe(
        spark, [{"file_path": ""}], "file_path string"
    )
    num_dirs = 1
    files_by_level = []
    while num_dirs:
        partitioned_dirs = pending_dirs.repartition(
            min(num_dirs, spark.sparkContext.defaultParallelism)
        )
        entries = checkpoint(
            partitioned_dirs.mapInArrow(
                list_dirs, "file_path string, is_folder boolean, size_bytes bigint"
            )
        )
        files_by_level.append(entries.filter("NOT is_folder").drop("is_folder"))
        pending_dirs = entries.filter("is_folder").select("file_path")
        num_dirs = pending_dirs.count()
    return reduce(DataFrame.unionByName, files_by_level)


def locate_files(spark: SparkSession, uri: str, predicate: Column) -> DataFrame:
    """Return the ``file_path`` and ``folder`` of the files under a directory that match ``predicate``.

    Files are hash-partitioned by path, so uneven directory sizes do not cause skew.
    """
    listing = list_files(spark, uri).filter(predicate)
    total_cost_bytes = (
        listing.agg(F.sum(col("size_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_cost_bytes / BYTES_PER_TASK),
    )
    paths = listing.select("file_path").repartition(num_partitions, "file_path")
    return paths.withColumn("folder", lit(qualify_uri(spark, uri)))


def read_files(spark: SparkSession, uri: str, predicate: Column) -> DataFrame:
    """Read the ``file_path`` and ``content`` of files that match ``predicate``. Other files are never opened."""
    return locate_files(spark, uri, predicate).mapInArrow(
        _read_contents, "file_path string, content binary"
    )


def select_files(files: DataFrame, predicate: Column) -> DataFrame:
    """Filter files by ``predicate`` and select only the columns that ``iter_file_openers`` needs."""
    return files.filter(predicate).select(
        "file_path", "content" if "content" in files.columns else "folder"
    )


def write_files(files: DataFrame, uri: str) -> DataFrame:
    """Write each row's ``content`` to its ``file_path`` under a directory and return the rows without ``content``.

    Existing files are overwritten, so task retries and reruns are idempotent. A path that would escape the
    directory fails the job.
    """
    write_partition = partial(
        _write_contents, resolve_arrow_uri(files.sparkSession, uri)
    )
    return checkpoint(files.mapInArrow(write_partition, files.drop("content").schema))


def resolve_arrow_uri(spark: SparkSession, uri: str) -> str:
    """Return a directory's absolute URI for use in tasks. Fails fast if Arrow has no filesystem for it."""
    absolute_uri = qualify_uri(spark, uri)
    try:
        get_arrow_filesystem(absolute_uri)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"This job opens single files through Arrow, which cannot reach {uri}: {error}"
        ) from error
    return absolute_uri


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for an absolute URI and the directory's path with a trailing ``/``."""
    filesystem, root = fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="%/:@")
    )
    return filesystem, root.rstrip("/") + "/"


def iter_file_openers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Callable[[], pa.NativeFile]]]:
    """Yield each file's path and a callable that opens it for random access. Runs inside a task."""
    filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}
    for batch in batches:
        paths = batch["file_path"].to_pylist()
        if "content" in batch.column_names:
            yield from zip(
                paths,
                (
                    partial(pa.BufferReader, content.as_buffer())
                    for content in batch["content"]
                ),
            )
            continue
        for path, uri in zip(paths, batch["folder"].to_pylist()):
            if uri not in filesystem_cache:
                filesystem_cache[uri] = get_arrow_filesystem(uri)
            filesystem, root = filesystem_cache[uri]
            yield path, partial(filesystem.open_input_file, root + path)


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = get_arrow_filesystem(uri)
    dir_paths = (path for batch in batches for path in batch["file_path"].to_pylist())
    entries = (
        entry
        for dir_path in dir_paths
        for entry in _iter_entries(filesystem, root + dir_path)
    )
    return to_record_batches(
        ((path[len(root) :], *rest) for path, *rest in entries), _ENTRY_SCHEMA
    )


def _iter_entries(
    filesystem: fs.FileSystem, dir_path: str
) -> Iterator[tuple[str, bool, int | None]]:
    """Yield a directory's entries. Local listings are streamed; for other filesystems, Arrow loads the full listing."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(dir_path) as entries:
            yield from (
                (entry.path, entry.is_dir(), entry.stat().st_size) for entry in entries
            )
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(dir_path)):
            yield entry.path, entry.type == fs.FileType.Directory, entry.size


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_contents() -> Iterator[tuple[str, bytes]]:
        for path, open_file in iter_file_openers(batches):
            with open_file() as source:
                yield path, source.read()

    return to_record_batches(iter_contents(), _FILE_SCHEMA)


def _write_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = get_arrow_filesystem(uri)
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            if ".." in path.split("/"):
                raise ValueError(f"Refusing to write outside the target folder: {path}")
            filesystem.create_dir(posixpath.dirname(root + path))
            with filesystem.open_output_stream(root + path, compression=None) as target:
                target.write(content.as_buffer())
        yield batch.drop_columns("content")
