"""Executor-side pixel packing and transforms for ``(height, width, channels)`` uint8 images."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_LANCZOS_LOBES = 3

# Limits the size of the floating-point arrays allocated in each resampling step.
_VALUES_AT_ONCE = 2**20

# For small images, computing resampling weights costs more than applying them, so recent small matrices are cached.
_KEPT_MATRICES, _KEPT_MATRIX_VALUES = 256, 2**14
_kept_weights: dict[tuple[int, ...], np.ndarray] = {}

# LZ4 adds negligible overhead, even for incompressible images.
_CODEC = "lz4"


class CorruptImageError(ValueError):
    """Raised when encoded image data is corrupt or does not match its header."""


@dataclass(frozen=True)
class ImageStrips:
    """An image too large to load at once. ``parts`` yields consecutive strips of rows and can be consumed only once."""

    shape: tuple[int, int, int]
    parts: Iterable[np.ndarray]

    @property
    def size(self) -> int:
        return math.prod(self.shape)


ImageData = np.ndarray | ImageStrips


def pack_pixels(pixels: Column) -> Column:
    """Pack non-null arrays of values in [0, 255] into binary, which is much cheaper to shuffle and store."""

    def to_bytes(arrays: pa.Array) -> pa.Array:
        return to_arrow_binary(
            arrays.flatten().to_numpy().astype(np.uint8),
            arrays.value_lengths().to_numpy(),
        )

    return arrow_udf(to_bytes, "binary")(pixels)


def unpack(packed: Column) -> Column:
    """Unpack a non-null binary column into arrays of unsigned byte values."""

    def to_values(binary_array: pa.Array) -> pa.Array:
        values = flatten_pixels(binary_array).astype(np.int32)
        return pa.ListArray.from_arrays(
            _compute_offsets(pc.binary_length(binary_array).to_numpy()), values
        )

    return arrow_udf(to_values, "array<int>")(packed)


def compress(packed: Column) -> Column:
    """Compress each non-null array of packed images into one binary value, for repeated transfer to Python workers."""

    def to_bytes(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                pa.compress(flatten_pixels(group.values), _CODEC, asbytes=True)
                for group in groups
            ],
            pa.binary(),
        )

    return arrow_udf(to_bytes, "binary")(packed)


def decompress(value: pa.Scalar) -> np.ndarray:
    """Decompress one value produced by ``compress`` into a flat array of concatenated pixel values."""
    with pa.input_stream(value.as_buffer(), compression=_CODEC) as stream:
        return np.frombuffer(stream.read(), np.uint8)


def flatten_pixels(pictures: pa.Array) -> np.ndarray:
    """Concatenate non-null images, stored as lists or packed bytes, into a flat array of pixel values."""
    if isinstance(pictures, pa.ListArray | pa.LargeListArray):
        return pictures.flatten().to_numpy(zero_copy_only=False)
    [joined] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(pictures)], pictures),
        pa.scalar(b"", pictures.type),
    )
    return np.frombuffer(joined.as_buffer(), np.uint8)


def to_arrow_binary(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from consecutive slices of ``data`` with the given lengths."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(_compute_offsets(lengths)), pa.py_buffer(data)],
    )


def as_arrow_lists(pictures: Sequence[np.ndarray | None]) -> pa.ListArray:
    """Convert images to an Arrow array with one flat integer list per image."""
    flat = [
        None if image is None else image.astype(np.int32).ravel() for image in pictures
    ]
    return pa.array(flat, pa.list_(pa.int32()))


def pack_images_to_arrow(pictures: Sequence[np.ndarray | None]) -> pa.BinaryArray:
    """Pack images into an Arrow binary array, using one byte per channel value."""
    packed = [
        None if image is None else image.astype(np.uint8).tobytes()
        for image in pictures
    ]
    return pa.array(packed, pa.binary())


def materialize_image(picture: ImageData) -> np.ndarray:
    """Return an image as a single array, concatenating its strips if needed."""
    return (
        np.concatenate(list(picture.parts))
        if isinstance(picture, ImageStrips)
        else picture
    )


def to_rgb(picture: ImageData) -> ImageData:
    """Convert an image to RGB, replicating greyscale across channels and dropping alpha without blending."""
    if isinstance(picture, ImageStrips):
        return ImageStrips((*picture.shape[:2], 3), map(to_rgb, picture.parts))
    return (
        picture[:, :, :3]
        if picture.shape[2] >= 3
        else picture[:, :, :1].repeat(3, axis=2)
    )


def pad_square(picture: ImageData) -> np.ndarray:
    """Pad an image to a square, centring it on a white background."""
    margins = [max(picture.shape[:2]) - length for length in picture.shape[:2]]
    pad_widths = [(margin // 2, margin - margin // 2) for margin in margins]
    return np.pad(
        materialize_image(picture), [*pad_widths, (0, 0)], constant_values=255
    )


def resize(picture: ImageData, height: int, width: int) -> np.ndarray:
    """Resize the width, then the height, with antialiased Lanczos resampling. The aspect ratio is not preserved."""
    strips = picture.parts if isinstance(picture, ImageStrips) else [picture]
    resized_strips = (
        _resample([strip.swapaxes(0, 1)], picture.shape[1], width).swapaxes(0, 1)
        for strip in strips
    )
    return _resample(resized_strips, picture.shape[0], height)


def _resample(strips: Iterable[np.ndarray], in_size: int, out_size: int) -> np.ndarray:
    """Resample consecutive strips along axis 0 by matrix multiplication, then round and clip to uint8."""
    if in_size == out_size:
        return np.concatenate(list(strips))
    acc, weight_sum, offset = 0, 0, 0
    for strip in strips:
        step = max(1, _VALUES_AT_ONCE // max(strip[0].size, out_size))
        for start in range(0, len(strip), step):
            rows = strip[start : start + step]
            weights = _lanczos_weights(in_size, out_size, offset, offset + len(rows))
            acc = acc + np.tensordot(weights, rows, 1)
            weight_sum = weight_sum + weights.sum(axis=1)
            offset = offset + len(rows)
    return np.clip(np.floor(acc / weight_sum[:, None, None] + 0.5), 0, 255).astype(
        np.uint8
    )


def _lanczos_weights(in_size: int, out_size: int, start: int, end: int) -> np.ndarray:
    """Return the Lanczos weights of input positions ``[start, end)`` when resampling ``in_size`` to ``out_size``."""
    if (cache_key := (in_size, out_size, start, end)) in _kept_weights:
        return _kept_weights[cache_key]
    scale = in_size / out_size
    centres = (np.arange(out_size)[:, None] + 0.5) * scale
    distance = (np.arange(start, end) + 0.5 - centres) / max(scale, 1)
    weights = (
        (abs(distance) < _LANCZOS_LOBES)
        * np.sinc(distance)
        * np.sinc(distance / _LANCZOS_LOBES)
    )
    if weights.size <= _KEPT_MATRIX_VALUES:
        if len(_kept_weights) >= _KEPT_MATRICES:
            del _kept_weights[next(iter(_kept_weights))]
        _kept_weights[cache_key] = weights
    return weights


def _compute_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
