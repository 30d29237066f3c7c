"""Read gzipped IDX files of greyscale images and their labels, with one row per item.

A decompressed file has a header of big-endian unsigned 32-bit values (magic number, count and, for images, height and
width), followed by one unsigned byte per pixel or label. A file is *readable* if it is valid gzip and contains all the
bytes its header declares. The image and label files of a pair share a *stem*: their path without the suffix.
"""

from __future__ import annotations

import gzip
import io
import math
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, left, length, when

from classmill.functions.batches import BATCH_BYTES, chunk_by_size, to_record_batches
from classmill.functions.pixels import to_arrow_binary, unpack
from classmill.functions.predictions import one_hot
from classmill.schemas import DIGIT_CLASS_COUNT
from classmill.sources.files import iter_file_openers, locate_files, select_files

# Suffix and magic number for each file type.
IMAGES_ENDING, IMAGES_MAGIC = "-images.gz", 2051
LABELS_ENDING, LABELS_MAGIC = "-labels.gz", 2049

_HEADER_SCHEMA = pa.schema(
    {"file_path": pa.string(), "magic": pa.int64(), "count": pa.int64()}
)

_KEPT_BYTES = 128 * 2**20
_ITEM_OVERHEAD_BYTES = 100


class _Block(NamedTuple):
    """A contiguous range of items from one file."""

    path: str
    count: int
    height: int
    width: int
    indices: np.ndarray
    data: bytes


def read_idx_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the image and label files under a directory, for tasks to open directly from storage."""
    return locate_files(spark, uri, _is_idx_file())


def read_idx_images(spark: SparkSession, uri: str) -> DataFrame:
    """Read the ``height``, ``width`` and ``pixels`` of every image in the readable files under a directory.

    Each file must be decompressed by a single task, so its images are rebalanced as packed bytes before further
    processing.
    """
    images = _load_packed_images(
        locate_files(spark, uri, col("file_path").endswith(IMAGES_ENDING))
    ).hint("rebalance")
    return images.select(
        "file_path",
        "item_index",
        "height",
        "width",
        unpack(col("item")).alias("pixels"),
    )


def read_idx_labels(
    spark: SparkSession, uri: str, class_count: int = DIGIT_CLASS_COUNT
) -> DataFrame:
    """Read every ``label`` in the readable files under a directory and add its ``one_hot`` encoding."""
    labels = _labels(
        locate_files(spark, uri, col("file_path").endswith(LABELS_ENDING))
    ).drop("count")
    return labels.withColumn("one_hot", one_hot(col("label"), class_count, "double"))


def join_labels(files: DataFrame, packed: bool = False) -> DataFrame:
    """Join images to labels by ``stem`` and item index, for file pairs with matching item counts.

    Joining per item distributes a large pair across all tasks, and pixels are shuffled as packed bytes. Including
    the count in the join key drops items from incomplete or mismatched pairs. If ``packed`` is set, ``pixels`` is
    returned as bytes.
    """
    images = _load_packed_images(files).withColumn("stem", _stem())
    labels = _labels(files).withColumn("stem", _stem())
    # Force a shuffle join: the planner only knows the compressed size and would broadcast far too many labels.
    joined_df = images.join(
        labels.hint("shuffle_hash"), ["stem", "count", "item_index"]
    )
    pixels = col("item") if packed else unpack(col("item"))
    return joined_df.select(
        "stem", "item_index", "label", "height", "width", pixels.alias("pixels")
    )


def validate_pairs(files: DataFrame) -> DataFrame:
    """Return ``image_count``, ``label_count`` and ``status`` ('ok' or the first failed check) for each ``stem``."""
    headers = select_files(files, _is_idx_file()).mapInArrow(
        _read_headers, "file_path string, magic bigint, count bigint"
    )
    is_image_file = col("file_path").endswith(IMAGES_ENDING)
    pairs = headers.groupBy(_stem().alias("stem")).agg(
        F.max(when(is_image_file, col("count"))).alias("image_count"),
        F.max(when(~is_image_file, col("count"))).alias("label_count"),
        F.count("*").alias("files"),
        F.count("count").alias("readable"),
        every(
            col("magic") == when(is_image_file, IMAGES_MAGIC).otherwise(LABELS_MAGIC)
        ).alias("right_magic"),
    )
    status = (
        when(col("files") < 2, "missing_file")
        .when(col("readable") < 2, "unreadable")
        .when(col("image_count") != col("label_count"), "count_mismatch")
        .when(~col("right_magic"), "bad_magic")
        .otherwise("ok")
    )
    return pairs.select("stem", "image_count", "label_count", status.alias("status"))


def _is_idx_file() -> Column:
    return col("file_path").endswith(IMAGES_ENDING) | col("file_path").endswith(
        LABELS_ENDING
    )


def _stem() -> Column:
    return left("file_path", length("file_path") - len(IMAGES_ENDING))


def _load_items(files: DataFrame, suffix: str, item_type: str) -> DataFrame:
    schema = f"file_path string, count bigint, height bigint, width bigint, item_index bigint, item {item_type}"
    return select_files(files, col("file_path").endswith(suffix)).mapInArrow(
        _read_items, schema
    )


def _load_packed_images(files: DataFrame) -> DataFrame:
    dimensions = {name: col(name).try_cast("int") for name in ("height", "width")}
    return _load_items(files, IMAGES_ENDING, "binary").withColumns(dimensions)


def _labels(files: DataFrame) -> DataFrame:
    return _load_items(files, LABELS_ENDING, "int").select(
        "file_path", "count", "item_index", col("item").alias("label")
    )


def _open_idx_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, tuple[int, ...] | None, BinaryIO | None]]:
    """Yield each file's path and, if it is readable, its header and a stream positioned at the first item.

    Integrity can only be verified at the end of the file, so files too large to buffer are decompressed twice.
    """
    for path, open_file in iter_file_openers(batches):
        header_struct = struct.Struct(">4I" if path.endswith(IMAGES_ENDING) else ">2I")
        with open_file() as source, gzip.GzipFile(fileobj=source, mode="rb") as stream:
            try:
                header = header_struct.unpack(stream.read(header_struct.size))
                expected_bytes = math.prod(header[1:])
                body = (
                    io.BytesIO(stream.read(expected_bytes))
                    if expected_bytes <= _KEPT_BYTES
                    else stream
                )
                is_readable = (
                    stream.seek(0, io.SEEK_END) >= header_struct.size + expected_bytes
                )
                if body is stream:
                    stream.seek(header_struct.size)
            except (gzip.BadGzipFile, EOFError, zlib.error, struct.error):
                is_readable = False
            yield (path, header, body) if is_readable else (path, None, None)


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (path, *(header[:2] if header else (None, None)))
        for path, header, _ in _open_idx_files(batches)
    )
    return to_record_batches(rows, _HEADER_SCHEMA)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for path, header, body in _open_idx_files(batches):
        if header:
            count, (height, width) = header[1], header[2:] or (1, 1)
            items_per_block = 1 + BATCH_BYTES // (height * width + _ITEM_OVERHEAD_BYTES)
            for start in range(0, count, items_per_block):
                indices = np.arange(start, min(start + items_per_block, count))
                yield _Block(
                    path,
                    count,
                    height,
                    width,
                    indices,
                    body.read(len(indices) * height * width),
                )


def _read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert blocks to Arrow record batches, with images as binary values and labels as integers."""
    for chunk in chunk_by_size(
        _iter_blocks(batches),
        lambda block: len(block.data) + len(block.indices) * _ITEM_OVERHEAD_BYTES,
    ):
        *file_metadata, indices, data = zip(*chunk)
        block_indices = np.repeat(np.arange(len(chunk)), list(map(len, indices)))
        path, count, height, width = (
            pa.array(values).take(block_indices) for values in file_metadata
        )
        if chunk[0].path.endswith(IMAGES_ENDING):
            items = to_arrow_binary(
                b"".join(data), height.to_numpy() * width.to_numpy()
            )
        else:
            items = np.frombuffer(b"".join(data), np.uint8).astype(np.int32)
        columns = {"file_path": path, "count": count, "height": height, "width": width}
        yield pa.record_batch(
            columns | {"item_index": np.concatenate(indices), "item": items}
        )
