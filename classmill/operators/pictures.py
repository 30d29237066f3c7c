"""Decode, transform, label and scale images in DataFrames.

An image is stored as ``height``, ``width``, ``channels`` and ``pixels``, with the value of row y, column x and
channel c at index ``(y * width + x) * channels + c``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from classmill.functions import pixels, png
from classmill.functions.batches import chunk_by_size
from classmill.functions.general import base_name
from classmill.functions.pixels import CorruptImageError, ImageData, ImageStrips
from classmill.functions.predictions import is_valid_class, one_hot
from classmill.operators.splits import split_by_ordinal
from classmill.operators.tables import encode_classes
from classmill.schemas import PICTURE_CLASSES, PICTURE_SHAPE, SPLITS

# A decoder yields one image, or None, per input value.
Adjustment = Callable[[ImageData], ImageData]
Decoder = Callable[[Iterable[bytes | None]], Iterable[ImageData | None]]

SHAPE_COLUMNS = ("height", "width", "channels")
_SOURCE_AND_OUTPUT_SHAPE_COLUMNS = tuple(
    prefix + name for prefix in ("source_", "") for name in SHAPE_COLUMNS
)

# Of the 200 numbered files of a class, the first 180 are for training.
LAST_TRAIN_ORDINAL = 180

_MAX_INT = 2**31 - 1

# A Spark row must be under 2 GB, and each pixel value takes four bytes.
_MAX_ROW_VALUES = 500_000_000


def is_png_path(path: Column) -> Column:
    """Check whether a path ends in ``.png`` (case-sensitive)."""
    return path.endswith(".png")


def has_shape(shape: Sequence[int]) -> Column:
    """Check whether an image has the given height, width and number of channels."""
    height, width, channels = shape
    return (
        (col("height") == height)
        & (col("width") == width)
        & (col("channels") == channels)
    )


def build_input_adjustments(shape: Sequence[int] = PICTURE_SHAPE) -> list[Adjustment]:
    """Return the adjustments that convert an image to RGB and resize it to a network's input shape."""
    return [pixels.to_rgb, partial(pixels.resize, height=shape[0], width=shape[1])]


def decode_pictures(
    df: DataFrame,
    adjustments: Sequence[Adjustment] = (),
    decoder: Decoder = png.decode_all,
    packed: bool = False,
) -> DataFrame:
    """Replace ``content`` with the decoded image columns, which are all null if decoding fails.

    ``adjustments`` run in the same pass, so large images are downscaled before they leave Python. The original shape
    is kept in ``source_height``, ``source_width`` and ``source_channels``. Pass a ``decoder`` for non-PNG formats.

    Images may be of any size. A valid result that exceeds Spark's row size limit keeps its shape but has null
    ``pixels``. With ``packed``, pixels are stored as binary, which is a quarter of the size and can also be scored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = decoder(content.as_py() for content in batch["content"])
            yield from _iter_adjusted_batches(
                batch.drop_columns("content"), images, adjustments, packed
            )

    return df.mapInArrow(decode_batches, _picture_schema(df.drop("content"), packed))


def adjust_pictures(df: DataFrame, adjustments: Sequence[Adjustment]) -> DataFrame:
    """Apply adjustments to already decoded images. The output schema matches ``decode_pictures``."""
    df = df.drop(*(f"source_{name}" for name in SHAPE_COLUMNS))

    def adjust_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shapes = zip(*(batch[name].to_pylist() for name in SHAPE_COLUMNS))
            images = (
                (
                    flat_pixels.values.to_numpy().astype(np.uint8).reshape(shape)
                    if flat_pixels.is_valid
                    else None
                )
                for flat_pixels, shape in zip(batch["pixels"], shapes)
            )
            yield from _iter_adjusted_batches(
                batch.drop_columns([*SHAPE_COLUMNS, "pixels"]), images, adjustments
            )

    return df.mapInArrow(
        adjust_batches, _picture_schema(df.drop(*SHAPE_COLUMNS, "pixels"))
    )


def _picture_schema(passthrough: DataFrame, packed: bool = False) -> StructType:
    shape_fields = [
        StructField(name, IntegerType()) for name in _SOURCE_AND_OUTPUT_SHAPE_COLUMNS
    ]
    pixels_field = StructField(
        "pixels", BinaryType() if packed else ArrayType(IntegerType())
    )
    return StructType([*passthrough.schema, *shape_fields, pixels_field])


def _iter_adjusted_batches(
    passthrough: pa.RecordBatch,
    images: Iterable[ImageData | None],
    adjustments: Sequence[Adjustment],
    packed: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield rows with their adjusted images in size-bounded batches, even if the adjustments enlarge the images."""
    offset = 0
    for chunk in chunk_by_size(
        (_apply_adjustments(image, adjustments) for image in images),
        lambda pair: _estimate_memory_bytes(*pair),
    ):
        yield _build_picture_batch(
            passthrough.slice(offset, len(chunk)), *zip(*chunk), packed
        )
        offset += len(chunk)


def _estimate_memory_bytes(shapes: tuple, image: np.ndarray | None) -> int:
    """Estimate memory as four bytes per output value plus the source image, which a view may keep in memory."""
    return (
        0 if image is None else 4 * image.size + math.prod(shapes[: len(SHAPE_COLUMNS)])
    )


def _build_picture_batch(
    passthrough: pa.RecordBatch,
    shapes: Sequence[tuple],
    images: Sequence[np.ndarray | None],
    packed: bool,
) -> pa.RecordBatch:
    columns = dict(zip(passthrough.column_names, passthrough.columns))
    columns |= {
        name: pa.array(sizes, pa.int32())
        for name, sizes in zip(_SOURCE_AND_OUTPUT_SHAPE_COLUMNS, zip(*shapes))
    }
    pixel_array = (
        pixels.pack_images_to_arrow(images) if packed else pixels.as_arrow_lists(images)
    )
    return pa.record_batch(columns | {"pixels": pixel_array})


def _apply_adjustments(
    source: ImageData | None, adjustments: Sequence[Adjustment]
) -> tuple[tuple, np.ndarray | None]:
    """Return the source and output shapes and the adjusted image, which is None if it exceeds the row size limit."""
    if source is not None:
        with suppress(CorruptImageError):
            adjusted = reduce(lambda image, adjust: adjust(image), adjustments, source)
            if adjusted.size <= _MAX_ROW_VALUES:
                return (*source.shape, *adjusted.shape), pixels.materialize_image(
                    adjusted
                )
            for _ in adjusted.parts if isinstance(adjusted, ImageStrips) else ():
                pass
            return (*source.shape, *adjusted.shape), None
    return (None,) * len(_SOURCE_AND_OUTPUT_SHAPE_COLUMNS), None


def label_from_path(
    df: DataFrame,
    path_col: str,
    classes: Sequence[str] = PICTURE_CLASSES,
    last_train_ordinal: int = LAST_TRAIN_ORDINAL,
    max_digits: int | None = 9,
) -> DataFrame:
    """Parse ``class_name`` and ``ordinal`` from names like ``cat_17.png``, and add ``label``, ``split`` and ``status``.

    The file name is split on its last underscore. The status is 'ok', 'unknown_class' (null label) or 'bad_name' (all
    other added columns are null).
    """
    file_name = base_name(col(path_col))
    pattern = rf"(?s)\A(.*)_([0-9]{{1,{max_digits or ''}}})\.png\z"
    parts = {
        "class_name": regexp_extract(file_name, pattern, 1),
        "ordinal": coalesce(
            regexp_extract(file_name, pattern, 2).try_cast("int"), lit(_MAX_INT)
        ),
    }
    parsed = df.withColumns(
        {part: when(file_name.rlike(pattern), value) for part, value in parts.items()}
    )
    labelled = split_by_ordinal(
        encode_classes(parsed, "class_name", classes, strict=False),
        "ordinal",
        last_train_ordinal,
    )
    error_status = when(col("ordinal").isNull(), "bad_name").when(
        col("label").isNull(), "unknown_class"
    )
    return labelled.withColumn("status", error_status.otherwise("ok"))


def validate_picture_files(
    files: DataFrame, path_col: str, max_digits: int | None = 9, packed: bool = False
) -> DataFrame:
    """Label files by name and decode them. ``reason`` says why a file is rejected for training, and is null if valid.

    Files with an invalid name are not decoded. With ``packed``, ``pixels`` is a binary column.
    """
    status = col("status")
    labelled = label_from_path(files, path_col, max_digits=max_digits)
    decoded = decode_pictures(
        labelled.withColumn("content", when(status == "ok", col("content"))),
        packed=packed,
    )
    reason = (
        when(status != "ok", status)
        .when(col("height").isNull(), "undecodable")
        .when(~has_shape(PICTURE_SHAPE), "other_shape")
    )
    passthrough_cols = files.drop("content").columns
    return decoded.select(
        *passthrough_cols,
        "split",
        "label",
        *SHAPE_COLUMNS,
        "pixels",
        reason.alias("reason"),
    )


def validate_tensors(
    df: DataFrame,
    shape: Sequence[int] = PICTURE_SHAPE,
    num_classes: int = len(PICTURE_CLASSES),
) -> DataFrame:
    """Validate the shape, label and split of decoded images, adding a rejection ``reason`` that is null if valid."""
    reason = (
        when(~has_shape(shape), "other_shape")
        .when(
            col("label").isNull() | ~is_valid_class(col("label"), num_classes),
            "bad_label",
        )
        .when(~col("split").isin(*SPLITS), "other_split")
    )
    return df.withColumn("reason", reason)


def filter_valid_pictures(validated: DataFrame) -> DataFrame:
    """Return the images that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason")


def get_rejected_pictures(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and rejection reason of the images that failed validation."""
    return validated.filter(col("reason").isNotNull()).select(*keys, "reason")


def describe_splits(
    df: DataFrame, num_classes: int = len(PICTURE_CLASSES)
) -> DataFrame:
    """Count all ``pictures`` and those ``labelled`` with a valid class, by split and shape. Does not read pixels."""
    labelled_count = count_if(is_valid_class(col("label"), num_classes))
    return df.groupBy("split", *SHAPE_COLUMNS).agg(
        count("*").alias("pictures"), labelled_count.alias("labelled")
    )


def scale_pixels(values: Column, element_type: str = "float") -> Column:
    """Scale pixel values from [0, 255] to [0, 1]."""
    return transform(values, lambda value: (value / 255.0).cast(element_type))


def prepare_tensors(
    df: DataFrame, num_classes: int = len(PICTURE_CLASSES)
) -> DataFrame:
    """Add flattened, scaled ``features`` and the ``one_hot`` target, which is null for an invalid label."""
    target = one_hot(col("label"), num_classes)
    return df.withColumns({"features": scale_pixels(col("pixels")), "one_hot": target})


def pixels_to_features(df: DataFrame) -> DataFrame:
    """Add the scaled pixels as a ``features`` vector column for Spark ML estimators."""
    return df.withColumn(
        "features", array_to_vector(scale_pixels(col("pixels"), "double"))
    )
