"""Extract ZIP archives to directories, or read their members as rows.

If a member name is duplicated, the last entry is used. Every entry is decompressed exactly once, in chunks, and an
archive is *unreadable* if any of its entries fails to decompress.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    right,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from classmill.functions.batches import BATCH_BYTES, chunk_by_size, to_record_batches
from classmill.runtime import broadcast_if_small, checkpoint
from classmill.sources.files import (
    BYTES_PER_TASK,
    OPEN_COST_BYTES,
    iter_file_openers,
    locate_files,
    get_arrow_filesystem,
    resolve_arrow_uri,
    select_files,
)

_COMMON_FIELDS = {
    "archive_path": pa.string(),
    "member_name": pa.string(),
    "error": pa.string(),
}
_MEMBER_SCHEMA = pa.schema(_COMMON_FIELDS | {"content": pa.binary()})
_STAGED_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | {"size_bytes": pa.int64(), "content_md5": pa.string(), "staged": pa.string()}
)
_CHUNK_SCHEMA = pa.schema(
    {"file_path": pa.string(), "first": pa.int64(), "entries": pa.int64()}
)

# Maximum size of a single value in a Spark row. This limit does not apply to extraction.
_MAX_CELL_BYTES = 2 * 10**9
_MAX_BROADCAST_ARCHIVES = 100_000

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Member names that need no sanitizing. Directory names must not contain a dot and file names must, so a file can
# never collide with a directory.
_SAFE_NAME_PATTERN = (
    r"\A(?:[\w (),+-]{1,200}/){0,8}[\w (),+-]{1,100}\.[\w (),+.-]{1,100}\z"
)


class _UnreadableArchiveError(Exception):
    """Raised when an archive cannot be read, as distinct from a failure to write to the destination."""

    def __str__(self) -> str:
        return f"{type(self.__cause__).__name__}: {self.__cause__}"


def is_archive(path: Column) -> Column:
    """Return whether ``path`` has a ``.zip`` extension."""
    return path.endswith(".zip")


def extract_archives(
    spark: SparkSession, store_uri: str, target_uri: str
) -> tuple[DataFrame, DataFrame]:
    """Extract archives under ``store_uri`` to their ``extraction_path``; return the members and unreadable archives.

    Member rows have ``archive_path``, ``member_name``, ``size_bytes``, ``content_md5`` and ``file_path``. Members and
    archives can be any size: only entry ranges are shuffled, so large archives are split across tasks, and bytes are
    streamed directly from archive to file. Staged files are committed only after their whole archive is validated.
    """
    archives_df = locate_files(spark, store_uri, is_archive(col("file_path")))
    arrow_target_uri = resolve_arrow_uri(spark, target_uri)
    chunks_df = checkpoint(
        archives_df.mapInArrow(_split_into_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    num_tasks = (
        archives_df.rdd.getNumPartitions() + chunks_df.where("first > 0").count()
    )
    repartitioned_df = chunks_df.repartition(
        num_tasks, "file_path", "first"
    ).withColumn("folder", lit(resolve_arrow_uri(spark, store_uri)))

    fs, root = get_arrow_filesystem(arrow_target_uri)
    staging = f"{root}_staging-{uuid.uuid4().hex}"
    fs.create_dir(staging)
    try:
        staged_df = checkpoint(
            repartitioned_df.mapInArrow(
                partial(_stage_members, arrow_target_uri, staging),
                from_arrow_schema(_STAGED_SCHEMA),
            )
        )
        output_path = extraction_path(col("archive_path"), col("member_name"))
        members_df = (
            exclude_unreadable_archives(staged_df)
            .drop("error")
            .withColumn("file_path", output_path)
        )
        committed_df = checkpoint(
            members_df.mapInArrow(
                partial(_commit_staged_files, arrow_target_uri),
                members_df.drop("staged").schema,
            )
        )
    finally:
        fs.delete_dir(staging)
    return committed_df, get_unreadable_archives(staged_df)


def read_archive_members(files_df: DataFrame, wanted: str = "") -> DataFrame:
    """Return ``archive_path``, ``member_name`` and ``content`` for each member of the archives in ``files_df``.

    Content is null unless the name contains a match for the regex ``wanted`` and the bytes fit in a row. The last row
    of an unreadable archive has an ``error``; see ``exclude_unreadable_archives`` and ``get_unreadable_archives``.
    """
    archives_df = select_files(files_df, is_archive(col("file_path")))
    return archives_df.mapInArrow(
        partial(_read_members, wanted), from_arrow_schema(_MEMBER_SCHEMA)
    )


def get_unreadable_archives(members_df: DataFrame) -> DataFrame:
    """Return one row per unreadable archive, with its ``archive_path`` and ``error``."""
    return (
        members_df.where(col("error").isNotNull())
        .groupBy("archive_path")
        .agg(F.min("error").alias("error"))
    )


def exclude_unreadable_archives(members_df: DataFrame) -> DataFrame:
    """Drop all rows that belong to unreadable archives. ``members_df`` is evaluated more than once."""
    unreadable_df = broadcast_if_small(
        get_unreadable_archives(members_df).drop("error"), _MAX_BROADCAST_ARCHIVES
    )
    return members_df.join(unreadable_df, "archive_path", "left_anti")


def extraction_path(archive_path: Column, member_name: Column) -> Column:
    """Return a member's output path relative to the target, in a directory named after its archive.

    Names that risk path traversal (such as those containing ``../``), collisions or rejection by the file system
    are sanitized to ``~<name hash>-<readable suffix>``.
    """
    readable_suffix = right(regexp_replace(member_name, r"[^\w.-]", "_"), lit(100))
    sanitized_name = concat(lit("~"), md5(member_name), lit("-"), readable_suffix)
    return concat_ws(
        "/",
        archive_path,
        when(member_name.rlike(_SAFE_NAME_PATTERN), member_name).otherwise(
            sanitized_name
        ),
    )


def _open_archive(source: pa.NativeFile) -> ZipFile:
    # Buffer small archives in memory, since one read is cheaper than many seeks.
    seekable = io.BytesIO(source.read()) if source.size() <= OPEN_COST_BYTES else source
    try:
        return ZipFile(seekable)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _UnreadableArchiveError from error


def _pieces(archive: ZipFile, entry: ZipInfo) -> Iterator[bytes]:
    try:
        with archive.open(entry) as member:
            yield from iter(partial(member.read, BATCH_BYTES), b"")
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _UnreadableArchiveError from error


def _iter_members(
    source: pa.NativeFile, entry_slice: slice = slice(None)
) -> Iterator[tuple[ZipInfo, Iterator[bytes]]]:
    """Yield each member in ``entry_slice`` with its byte chunks. Unconsumed data is still read to detect corruption."""
    with _open_archive(source) as archive:
        for entry in archive.infolist()[entry_slice]:
            byte_chunks = _pieces(archive, entry)
            if archive.getinfo(entry.filename) is entry and not entry.filename.endswith(
                "/"
            ):
                yield entry, byte_chunks
            for _ in byte_chunks:
                pass


def _read_members(
    wanted: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for path, open_file in iter_file_openers(batches):
            with open_file() as source:
                try:
                    for entry, byte_chunks in _iter_members(source):
                        include_content = (
                            re.search(wanted, entry.filename)
                            and entry.file_size <= _MAX_CELL_BYTES
                        )
                        yield path, entry.filename, None, (
                            b"".join(byte_chunks) if include_content else None
                        )
                except _UnreadableArchiveError as error:
                    yield path, None, str(error), None

    return to_record_batches(iter_rows(), _MEMBER_SCHEMA)


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each archive's entries into task-sized ranges. Errors for unreadable archives are deferred to staging."""

    def iter_rows() -> Iterator[tuple[str, int, int]]:
        for path, open_file in iter_file_openers(batches):
            with open_file() as source:
                try:
                    sizes = [
                        entry.file_size + OPEN_COST_BYTES
                        for entry in _open_archive(source).infolist()
                    ]
                except _UnreadableArchiveError:
                    sizes = [0]
            for indices in chunk_by_size(
                range(len(sizes)), sizes.__getitem__, BYTES_PER_TASK
            ):
                yield path, indices[0], len(indices)

    return to_record_batches(iter_rows(), _CHUNK_SCHEMA)


def _stage_members(
    target_uri: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = get_arrow_filesystem(target_uri)

    def write_staged_file(byte_chunks: Iterator[bytes]) -> tuple[int, str, str]:
        staged_path = f"{staging}/{uuid.uuid4().hex}"
        digest = hashlib.md5(usedforsecurity=False)
        with fs.open_output_stream(staged_path) as output_stream:
            for chunk in byte_chunks:
                output_stream.write(chunk)
                digest.update(chunk)
            return output_stream.tell(), digest.hexdigest(), staged_path

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        entry_ranges = zip(batch["first"].to_pylist(), batch["entries"].to_pylist())
        for (path, open_file), (start, num_entries) in zip(
            iter_file_openers([batch]), entry_ranges
        ):
            with open_file() as source:
                try:
                    for entry, byte_chunks in _iter_members(
                        source, slice(start, start + num_entries)
                    ):
                        yield path, entry.filename, None, *write_staged_file(
                            byte_chunks
                        )
                except _UnreadableArchiveError as error:
                    yield path, None, str(error), None, None, None

    return to_record_batches(
        (row for batch in batches for row in iter_rows(batch)), _STAGED_SCHEMA
    )


def _commit_staged_files(
    target_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = get_arrow_filesystem(target_uri)
    for batch in batches:
        for staged_path, output_path in zip(
            batch["staged"].to_pylist(), batch["file_path"].to_pylist()
        ):
            # An earlier attempt of this task may have moved the file already.
            if (
                fs.get_file_info(staged_path).is_file
                or not fs.get_file_info(root + output_path).is_file
            ):
                fs.create_dir(posixpath.dirname(root + output_path))
                fs.move(staged_path, root + output_path)
        yield batch.drop_columns("staged")
