"""Executor-side decoder for 8-bit, non-interlaced PNGs. Small images are decoded in batches, large ones in strips."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from classmill.functions.batches import chunk_by_size
from classmill.functions.pixels import CorruptImageError, ImageData, ImageStrips

_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_TYPE = 3

# Scanline filter types, numbered as in the PNG specification.
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)

# Guard against decompression bombs: inflate at most this many pixel bytes at a time, or one row if that is larger.
_STRIP_BYTES = 2**24


class Scanlines(NamedTuple):
    """Image rows that have been decompressed but not yet unfiltered."""

    filters: np.ndarray
    values: np.ndarray
    palette: np.ndarray | None


def decode_all(contents: Iterable[bytes | None]) -> Iterator[ImageData | None]:
    """Decode each PNG and apply its palette, if any. Yield None for corrupt or unsupported files.

    Large images are decoded lazily as ``ImageStrips``, so corruption may only be detected when the strips are read.
    """
    for batch in chunk_by_size(
        map(_parse_png, contents),
        lambda item: item.values.size if isinstance(item, Scanlines) else 0,
    ):
        decoded = iter(
            _reconstruct_images([item for item in batch if isinstance(item, Scanlines)])
        )
        yield from (
            next(decoded) if isinstance(item, Scanlines) else item for item in batch
        )


def _parse_png(content: bytes | None) -> Scanlines | ImageStrips | None:
    if not content or not content.startswith(_SIGNATURE):
        return None
    try:
        chunks = _read_chunks(content)
        width, height, bit_depth, colour_type, *methods = struct.unpack(
            ">iiBBBBB", chunks[b"IHDR"]
        )
        if bit_depth != 8 or any(methods) or min(width, height) <= 0:
            return None
        channels = _CHANNELS[colour_type]
        palette = (
            np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
            if colour_type == _PALETTE_TYPE
            else None
        )
        strips = _inflate(chunks[b"IDAT"], height, width, channels, palette)
        if height * width * channels <= _STRIP_BYTES:
            return next(strips)
    except (KeyError, ValueError, struct.error):
        return None
    return ImageStrips(
        (height, width, channels if palette is None else 3), _reconstruct_strips(strips)
    )


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data for each chunk type. Raise unless every chunk through IEND has a valid CRC."""
    chunks = defaultdict(list)
    offset = len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise CorruptImageError("Wrong checksum")
        chunks[chunk_type].append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(data) for chunk_type, data in chunks.items()}


def _inflate(
    packed: bytes, height: int, width: int, channels: int, palette: np.ndarray | None
) -> Iterator[Scanlines]:
    decompressor = zlib.decompressobj()
    rows_per_strip = max(1, _STRIP_BYTES // (width * channels))
    for start_row in range(0, height, rows_per_strip):
        num_rows = min(rows_per_strip, height - start_row)
        is_last = start_row + rows_per_strip >= height
        try:
            # Request one extra byte on the last strip to detect trailing data.
            data = decompressor.decompress(
                packed, num_rows * (1 + width * channels) + is_last
            )
            rows = np.frombuffer(data, np.uint8).reshape(num_rows, 1 + width * channels)
        except (ValueError, zlib.error) as error:
            raise CorruptImageError("The data does not fit the header") from error
        if rows[:, 0].max() > _PAETH or (is_last and not decompressor.eof):
            raise CorruptImageError("Unknown filter or unfinished data")
        packed = decompressor.unconsumed_tail
        yield Scanlines(
            rows[:, 0], rows[:, 1:].reshape(num_rows, width, channels), palette
        )


def _reconstruct_strips(strips: Iterator[Scanlines]) -> Iterator[np.ndarray]:
    prev_row = None
    for filters, values, palette in strips:
        if prev_row is not None:
            filters = np.insert(filters, 0, _NONE)
            values = np.concatenate([prev_row, values])
        [rows] = _reconstruct_images([Scanlines(filters, values, None)])
        decoded_strip = _apply_palette(rows if prev_row is None else rows[1:], palette)
        if decoded_strip is None:
            raise CorruptImageError("A colour is missing from the palette")
        prev_row = rows[-1:]
        yield decoded_strip


def _reconstruct_images(batch: Sequence[Scanlines]) -> list[np.ndarray | None]:
    """Reconstruct images from scanlines. Images that need the slower diagonal path are batched by similar size."""
    images, indices_by_size = {}, defaultdict(list)
    for index, scanlines in enumerate(batch):
        filters = _simplify_filters(scanlines)
        if filters.max() <= _UP:
            images[index] = _unfilter_by_rows(filters, scanlines.values)
        else:
            indices_by_size[
                tuple((dim - 1).bit_length() for dim in scanlines.values.shape[:2])
            ].append(index)
    for indices in indices_by_size.values():
        images.update(
            zip(indices, _unfilter_by_diagonals([batch[index] for index in indices]))
        )
    return [
        _apply_palette(images[index], scanlines.palette)
        for index, scanlines in enumerate(batch)
    ]


def _apply_palette(image: np.ndarray, palette: np.ndarray | None) -> np.ndarray | None:
    if palette is None:
        return image
    return palette[image[:, :, 0]] if image.max() < len(palette) else None


def _simplify_filters(scanlines: Scanlines) -> np.ndarray:
    """Replace Paeth with a cheaper equivalent: Sub in the first row, and Up in images one pixel wide."""
    filters = scanlines.filters.copy()
    if filters[0] == _PAETH:
        filters[0] = _SUB
    if scanlines.values.shape[1] == 1:
        filters[filters == _PAETH] = _UP
    return filters


def _unfilter_by_rows(filters: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Reverse filters with cumulative sums modulo 256: along the row for Sub, down from the last non-Up row for Up."""
    image = values.copy()
    image[filters == _SUB] = np.cumsum(values[filters == _SUB], axis=1, dtype=np.uint8)
    if _UP not in filters:
        return image
    prefix_sums = np.cumulative_sum(image, axis=0, dtype=np.uint8, include_initial=True)
    return (
        prefix_sums[1:]
        - prefix_sums[
            np.maximum.accumulate(np.where(filters == _UP, 0, np.arange(len(filters))))
        ]
    )


def _unfilter_by_diagonals(batch: Sequence[Scanlines]) -> list[np.ndarray]:
    """Reverse any filter type for similarly sized images by stacking their channels in one zero-padded array.

    Each pixel depends on its left, upper and upper-left neighbours, so a whole anti-diagonal is decoded in one step.
    """
    height, width, _ = np.max(
        [scanlines.values.shape for scanlines in batch], axis=0
    ).tolist()
    channel_ends = np.cumsum([scanlines.values.shape[2] for scanlines in batch])
    stacked = np.zeros((height + 1, width + 1, channel_ends[-1]), np.uint8)
    filters = np.zeros((height, channel_ends[-1]), np.uint8)
    images = []
    for scanlines, end in zip(batch, channel_ends):
        num_rows, num_cols, channels = scanlines.values.shape
        filters[:num_rows, end - channels : end] = scanlines.filters[:, None]
        images.append(stacked[1 : num_rows + 1, 1 : num_cols + 1, end - channels : end])
        images[-1][...] = scanlines.values

    flat = stacked.reshape(-1, channel_ends[-1])
    filter_masks = {
        kind: filters == kind
        for kind in (_SUB, _UP, _AVERAGE, _PAETH)
        if kind in filters
    }
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        *neighbours, pixels = (
            flat[diagonal + top * width + offset :: width][: bottom - top]
            for offset in (0, 1, width + 1, width + 2)
        )
        upper_left, above, left = (values.astype(np.int16) for values in neighbours)
        predicted = sum(
            mask[top:bottom] * _filter_predictor(kind, left, above, upper_left)
            for kind, mask in filter_masks.items()
        )
        pixels += predicted.astype(np.uint8)
    return images


def _filter_predictor(
    kind: int, left: np.ndarray, above: np.ndarray, upper_left: np.ndarray
) -> np.ndarray:
    """Compute the Sub, Up, Average or Paeth predictor from neighbouring pixels."""
    if kind <= _UP:
        return left if kind == _SUB else above
    if kind == _AVERAGE:
        return (left + above) >> 1
    dist_left = abs(above - upper_left)
    dist_above = abs(left - upper_left)
    dist_upper_left = abs(left + above - 2 * upper_left)
    fallback = np.where(dist_above <= dist_upper_left, above, upper_left)
    return np.where(
        dist_left <= np.minimum(dist_above, dist_upper_left), left, fallback
    )
