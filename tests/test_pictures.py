"""Tests for image decoding and preprocessing. The corrupt files are synthetic."""

import struct
import zlib
from functools import partial

import numpy as np
import pytest

from classmill.functions import pixels, png
from classmill.operators.pictures import decode_pictures, pixels_to_features
from classmill.plans.picture_serving import classify_requests
from classmill.plans.picture_sets import archives_to_training_set
from classmill.queries import pictures as queries
from classmill.sources.datasets import read_table
from classmill.sources.picture_folders import read_pictures
from tests import brute_force
from tests.builders import (
    make_timestamp,
    create_df,
    make_random_pixels,
    make_image_payload,
    make_solid_png,
    encode_png,
    make_png_chunk,
    collect_sorted_rows,
    write_folder,
)
from tests.odd_tables import make_image_files


def decode(*contents):
    return list(png.decode_all(contents))


def image_to_columns(image):
    return (None,) * 4 if image is None else (*image.shape, image.ravel().tolist())


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decodes_mixed_shapes_and_filters_in_one_batch():
    sizes = [(1, 1), (1, 9), (9, 1), (2, 2), (5, 7), (7, 5), (8, 8), (33, 17)]
    images = [
        make_random_pixels(*size, channels)
        for size in sizes
        for channels in (1, 2, 3, 4)
    ]
    cases = [(image, filters) for image in images for filters in ([1], [3], [4, 2, 0])]
    decoded = decode(*(encode_png(image, filters) for image, filters in cases))
    assert all(
        np.array_equal(actual, expected)
        for actual, (expected, _) in zip(decoded, cases, strict=True)
    )


def test_decodes_paeth_ties_and_palettes():
    indices = make_random_pixels(12, 12, 1) % 3
    palette = make_random_pixels(3, 3)
    assert np.array_equal(
        decode(encode_png(indices, [4], palette))[0], palette[indices[:, :, 0]]
    )
    assert decode(encode_png(indices, [4], palette[:2])) == [None]


def test_rejects_truncated_and_corrupt_pngs():
    valid_png = encode_png(make_random_pixels(3, 3, 3), [4])
    truncated_pngs = [valid_png[:length] for length in range(len(valid_png))]
    corrupt_pngs = [
        valid_png[:offset] + bytes([valid_png[offset] ^ 1]) + valid_png[offset + 1 :]
        for offset in range(len(valid_png))
    ]
    assert all(image is None for image in decode(None, *truncated_pngs, *corrupt_pngs))


@pytest.mark.parametrize(
    ("width", "height", "data"),
    [
        (1, 1, b"\5\0"),
        (1, 1, b"\0"),
        (1, 1, b"\0\0\0"),
        (0, 1, b"\0"),
        (2**31, 2**31, b""),
    ],
)
def test_rejects_data_inconsistent_with_header(width, height, data):
    header = make_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    content = (
        b"\x89PNG\r\n\x1a\n"
        + header
        + make_png_chunk(b"IDAT", zlib.compress(data))
        + make_png_chunk(b"IEND", b"")
    )
    assert decode(content) == [None]


@pytest.mark.parametrize("shape", [(1, 1), (16, 400), (32, 33), (77, 20)])
def test_resize_matches_lanczos_reference_and_preserves_solid_colour(shape):
    image = make_random_pixels(*shape, 3)
    assert (
        abs(pixels.resize(image, 32, 32) - brute_force.resize_lanczos(image)).max() <= 1
    )
    assert (
        pixels.resize(np.broadcast_to(image[0, 0], image.shape), 32, 32) == image[0, 0]
    ).all()


@pytest.mark.parametrize("filters", [[0, 1, 2], [2], [2, 2, 1], [4, 3, 2, 1, 0]])
def test_strip_decoding_matches_full_image_decoding(monkeypatch, filters):
    image = make_random_pixels(41, 23, 1)
    palette = make_random_pixels(256, 3)
    contents = [encode_png(image, filters), encode_png(image, filters, palette)]
    full_images = decode(*contents)
    assert np.array_equal(full_images[0], image)
    expected = [
        pixels.resize(pixels.to_rgb(full_image), 8, 8) for full_image in full_images
    ]
    monkeypatch.setattr(png, "_STRIP_BYTES", 100)
    monkeypatch.setattr(pixels, "_VALUES_AT_ONCE", 50)
    assert all(
        np.array_equal(pixels.materialize_image(strips), full_image)
        for strips, full_image in zip(decode(*contents), full_images)
    )
    assert np.array_equal(
        [pixels.resize(pixels.to_rgb(strips), 8, 8) for strips in decode(*contents)],
        expected,
    )


def test_images_with_extreme_dimensions_are_resized_and_scored(spark):
    def load_channel_mean_model():
        return lambda tensors: tensors.mean(axis=(1, 2))

    contents = [
        make_solid_png(9500, 9500, [9, 0, 0]),
        make_solid_png(1, 1_000_001, [0, 9, 0]),
    ]
    contents += [make_solid_png(1_000_001, 1, [0, 0, 9])]
    requests_df = create_df(
        spark,
        "picture_requests",
        [
            (n, make_timestamp(1), 1, make_image_payload(data))
            for n, data in enumerate(contents)
        ],
    )
    responses_df = classify_requests(
        load_channel_mean_model, requests_df, ["red", "green", "blue"]
    ).select("request_id", "result")
    assert collect_sorted_rows(responses_df) == [(0, "red"), (1, "green"), (2, "blue")]


def test_oversized_image_is_distinguished_from_corrupt_image(spark, monkeypatch):
    monkeypatch.setattr(png, "_STRIP_BYTES", 100)
    monkeypatch.setattr("classmill.operators.pictures._MAX_ROW_VALUES", 1000)
    valid_png = make_solid_png(30, 20, [1, 2, 3])
    missing_row_png = make_solid_png(31, 20, [1, 2, 3])[:33] + valid_png[33:]
    decoded_df = decode_pictures(
        create_df(spark, "content binary", [(valid_png,), (missing_row_png,)])
    )
    assert collect_sorted_rows(decoded_df.select("height", "width", "pixels")) == [
        (None, None, None),
        (30, 20, None),
    ]


def test_pad_square_centres_image_on_white_background():
    assert pixels.pad_square(np.zeros((1, 4, 1), np.uint8))[:, 0, 0].tolist() == [
        255,
        0,
        255,
        255,
    ]


def test_rows_stay_aligned_with_images_when_large_batch_is_split(spark):
    contents = [
        encode_png(np.full((200, 200, 4), intensity, np.uint8))
        for intensity in range(3)
    ]
    files_df = create_df(
        spark, "id int, content binary", [(n, contents[n % 3]) for n in range(130)]
    ).coalesce(1)
    decoded_df = decode_pictures(
        files_df, [pixels.to_rgb, partial(pixels.resize, height=1, width=1)]
    )
    assert collect_sorted_rows(
        decoded_df.select("id", "source_channels", "pixels")
    ) == [(n, 4, [n % 3] * 3) for n in range(130)]


def test_decode_pictures_accepts_custom_decoder(spark):
    def decode_raw_greyscale(contents):
        return (
            content and np.frombuffer(content, np.uint8).reshape(1, -1, 1)
            for content in contents
        )

    decoded_df = decode_pictures(
        create_df(spark, "content binary", [(b"\1\2",), (None,)]),
        [pixels.to_rgb],
        decode_raw_greyscale,
    )
    assert collect_sorted_rows(decoded_df.select("width", "pixels")) == [
        (None, None),
        (2, [1, 1, 1, 2, 2, 2]),
    ]


def test_read_pictures_returns_one_row_per_png_file(spark, tmp_path):
    decoded_df = read_pictures(spark, write_folder(tmp_path, make_image_files()))
    actual_df = decoded_df.select("file_path", "height", "width", "channels", "pixels")
    files = sorted(
        (path, content)
        for path, content in make_image_files().items()
        if path.endswith(".png")
    )
    assert collect_sorted_rows(actual_df) == [
        (path, *image_to_columns(brute_force.decode_png(content)))
        for path, content in files
    ]


def test_pixels_to_features_returns_scaled_ml_vector(spark):
    features = (
        pixels_to_features(create_df(spark, "pixels array<int>", [([0, 51, 255],)]))
        .first()
        .features
    )
    assert features.toArray().tolist() == [0.0, 0.2, 1.0]


def test_resampling_weight_cache_is_bounded_and_reused(monkeypatch):
    monkeypatch.setattr(pixels, "_kept_weights", cache := {})
    for width in (*range(1, 400), 5000):
        pixels.resize(make_random_pixels(32, width, 1), 32, 32)
    assert len(cache) == 256
    assert max(weights.size for weights in cache.values()) == 399 * 32
    expected = pixels.resize(make_random_pixels(45, 20, 3), 32, 32)
    monkeypatch.setattr(
        np, "sinc", lambda _: pytest.fail("The weights were computed again")
    )
    assert np.array_equal(
        pixels.resize(make_random_pixels(45, 20, 3), 32, 32), expected
    )
