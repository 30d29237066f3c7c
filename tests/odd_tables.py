"""A small dataset of edge-case tables. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

import json
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from classmill.tracking.registry import RegisteredModel
from tests.builders import (
    CSV_HEADER,
    PERSON,
    make_timestamp,
    csv_line,
    encode_idx,
    make_random_pixels,
    make_image_payload,
    encode_png,
    make_zip,
)

NAN = math.nan


def _census_records() -> list[tuple]:
    # U+FFFD sorts before the emoji by code point, but after it in UTF-16.
    workclasses = [
        "Company",
        "Company",
        "company",
        "Company ",
        "",
        "?",
        "é",
        "e\u0301",
        "\ufffd",
        "\U0001f600",
        None,
    ]
    incomes = ["<=50K", ">50K", "<=50K", ">50K", "<=50K", ">50k", None]
    overrides = [
        {"workclass": workclasses[i % 11], "hours_per_week": i, "age": i % 13 or None}
        for i in range(77)
    ]
    return [
        (i - 5, *(PERSON | override).values(), incomes[i % 7])
        for i, override in enumerate(overrides)
    ]


def _census_files() -> list[tuple]:
    lines = [
        csv_line(1),
        csv_line(1),
        "",
        " \t",
        csv_line(
            "+2",
            separator="\t, ",
            native_country='"Upper, Lower"',
            age='"41"',
            race='""',
            sex="",
        ),
        csv_line(3, age="4.5", fnlwgt="many"),
        csv_line(4, capital_gain=2**31),
        csv_line(2**63, capital_loss="1e3"),
        csv_line(5, education_num="١"),
        csv_line(6) + ",",
        csv_line(7, occupation='"never closed'),
        csv_line(8, occupation="back\\slash #1", workclass='" inner "'),
        "9, short",
    ]
    contents = {
        "a/plain.csv": "\n".join([CSV_HEADER, *lines]) + "\n",
        "a/b c/crlf+100%.csv": "\r\n".join([CSV_HEADER, *lines]),
        "clash.csv": 'a-b, a_b ,"c,d",,\n',
        "empty.csv": "",
        "blank header.csv": f" \n{csv_line(10)}\n{csv_line(10)}",
        "record as header.csv": f"{csv_line(11)}\n{csv_line(11)}",
        "header.csv": CSV_HEADER,
    }
    return [(path, make_timestamp(1), content) for path, content in contents.items()]


def _score_requests() -> list[tuple]:
    mixed_records = [
        PERSON,
        7,
        None,
        "text",
        [PERSON],
        {},
        PERSON | {"age": "40"},
        PERSON | {"sex": 1},
        PERSON | {"race": ""},
    ]
    payloads = [
        json.dumps(
            [
                PERSON | {"hours_per_week": 47.5},
                PERSON | {"workclass": "New"},
                PERSON | {"workclass": "Old"},
            ]
        ),
        json.dumps(mixed_records, indent=1),
        json.dumps(
            [
                PERSON | {"race": "", "sex": "f", "extra": {"a": ["},{"]}},
                PERSON | {"race": ""},
            ]
        ),
        "[]",
        json.dumps(PERSON),
        json.dumps([PERSON])[:-2],
        "",
        None,
    ]
    rows = [
        (
            10 * payload_index + version_index,
            make_timestamp(1 + payload_index, 23),
            version_index or None,
            version,
            payload,
        )
        for payload_index, payload in enumerate(payloads)
        for version_index, version in enumerate((1, 2, 9, None))
    ]
    return rows + rows[:6]


def _run_log() -> list[tuple]:
    entries = [
        (1, 100, "b", 1, "au_roc", 0.9),
        (1, 100, "b", 2, "au_roc", NAN),
        (2, 100, "b", 3, "au_roc", 0.1),
        (2, 100, "b", 3, "au_roc", 0.8),
        (3, 100, "a", 1, "au_roc", 0.8),
        (4, 100, "a", 1, "au_roc", 0.8),
        (5, None, "c", 1, "au_roc", 1.0),
        (6, 101, "d", 1, "au_roc", None),
        (7, 102, "e", 2, "truePostive", 5.0),
        (7, None, "renamed", 3, "other", 1.0),
        (7, 102, "e", 1, "truePositive", 4.0),
        (7, 102, "e", 1, "columns", None),
    ]
    rows = [
        (
            entry_id,
            run_id,
            parent_id,
            "x",
            name,
            make_timestamp(day),
            metric,
            value,
            ["age", None] if metric == "columns" else None,
        )
        for entry_id, (run_id, parent_id, name, day, metric, value) in enumerate(
            entries
        )
    ]
    return rows + rows[:3]


def _holdout_scores() -> list[tuple]:
    scores_by_run = {
        1: [
            (1, 0.9),
            (0, 0.9),
            (1, 0.7),
            (1, 0.5),
            (0, 0.3),
            (0, 0.1),
            (None, 0.2),
            (2, 0.2),
            (0, NAN),
            (0, 1.5),
        ],
        2: [(1, 0.0), (1, 1.0)],
        3: [(0, 0.5), (1, 0.5)],
        4: [(None, None), (1, -0.1)],
    }
    rows = [
        (run_id, 59 + i, *row)
        for run_id, scores in scores_by_run.items()
        for i, row in enumerate(scores)
    ]
    return [*rows, *rows[:2], (5, 999, 0, 0.6)]


def make_image_files() -> dict[str, bytes]:
    valid_png = encode_png(make_random_pixels(32, 32, 3), filters=range(5))
    members = [
        ("cat_1.png", b"old"),
        ("sub/", b""),
        ("sub/dog_181.png", valid_png),
        ("../up.txt", b""),
        ("cat_1.png", valid_png),
    ]
    return {
        "a/cat_007.png": valid_png,
        "a/dog_181.png": encode_png(
            make_random_pixels(32, 32, 1) % 4, palette=make_random_pixels(4, 3)
        ),
        "a/b c/ship_2.png": encode_png(make_random_pixels(32, 32, 4), filters=[4]),
        "a/frog_3.png": encode_png(make_random_pixels(5, 9, 2), filters=[3]),
        "a/_4.png": valid_png,
        "a/.png": valid_png,
        "a/old_cat_5.png": valid_png,
        "a/Cat_6.png": valid_png,
        "a/cat_1234567890.png": valid_png,
        "a/cat_8.PNG": valid_png,
        "a/bird_9.png": b"",
        "a/bird_10.png": valid_png[:-1],
        "z/one.zip": make_zip(*members),
        "z/empty.zip": make_zip(),
        "z/nothing.zip": b"",
        "z/damaged.zip": make_zip(
            ("cat_2.png", valid_png), ("b.txt", b"intact")
        ).replace(b"intact", b"broken"),
    }


def _image_requests() -> list[tuple]:
    base_payload = make_image_payload(encode_png(make_random_pixels(20, 70, 1)))
    payloads = [
        make_image_payload(encode_png(make_random_pixels(32, 32, 4))),
        base_payload[:40] + "\\r\\n" + base_payload[40:],
        make_image_payload(b"no picture"),
        *(
            '{"imagebase64": ""}',
            '{"imagebase64": "QQ"}',
            '{"imagebase64": "Q Q="}',
            '{"imagebase64": 1234}',
        ),
        *(
            '{"ImageBase64": "QQ=="}',
            '{"imagebase64": null}',
            '["QQ=="]',
            '{"imagebase64": "QQ=="',
            "{} {}",
            None,
        ),
    ]
    rows = [
        (request_id, make_timestamp(1), 1, payload)
        for request_id, payload in enumerate(payloads)
    ]
    return rows + rows[:2]


def _image_tensors() -> list[tuple]:
    image_specs = [
        (split, (32, 32, 3), label)
        for split, label in (("train", 0), ("test", 9), ("test", 10), ("Test", 1))
    ]
    image_specs += [
        ("", (2, 3, 1), None),
        ("a/b=%", (1, 1, 3), -1),
        ("01", (1, 1, 3), 1),
    ]
    return [
        (
            image_id,
            split,
            *shape,
            make_random_pixels(*shape, seed=image_id).ravel().tolist(),
            label,
        )
        for image_id, (split, shape, label) in enumerate(image_specs)
    ]


def _image_scores() -> list[tuple]:
    tied = [0.0, 0.5, 0.5] + [0.0] * 7
    one_hot = [0.0] * 9 + [1.0]
    invalid = [
        None,
        [],
        one_hot[1:],
        [None, *one_hot[1:]],
        [NAN, *one_hot[1:]],
        [-1.0, *one_hot[1:]],
        [2.0, *one_hot[1:]],
    ]
    return [
        *[
            (1, 2, 1, "test", label, probabilities)
            for label in (0, 1, 9, 10, None)
            for probabilities in (tied, one_hot)
        ],
        *[(1, 3, 2, "test", 0, probabilities) for probabilities in invalid],
        (1, 1, 3, "test", 0, one_hot),
        (1, 4, 3, "train", 0, one_hot),
        *[
            (2, 1 + image_id % 2, image_id, "test", image_id % 10, one_hot)
            for image_id in range(250)
        ],
    ]


def make_digit_files() -> dict[str, bytes]:
    images = make_random_pixels(3, 28, 28)
    labels = np.array([7, 255, 0])
    pairs = {
        "a/train": (
            encode_idx(2051, images, trailer=b"more"),
            encode_idx(2049, labels),
        ),
        "a/test": (encode_idx(1, images), encode_idx(2049, labels)),
        "a/valid": (encode_idx(2051, images), encode_idx(2049, labels)),
        "b/train": (encode_idx(2051, images), encode_idx(2049, labels[:2])),
        "b/test": (encode_idx(2051, images, count=2**32 - 1), encode_idx(2049, labels)),
        "c/train": (encode_idx(2051, images)[:-3], b"no gzip"),
        "c/test": (encode_idx(2051, images), b""),
        "d/train": (encode_idx(2051, images[:0]), encode_idx(2049, labels[:0])),
        "d/e/test": (
            encode_idx(2051, make_random_pixels(3, 2, 5)),
            encode_idx(2049, labels),
        ),
    }
    files = {
        f"{stem}-{kind}.gz": data
        for stem in pairs
        for kind, data in zip(("images", "labels"), pairs[stem])
    }
    return files | {"f/train-labels.gz": encode_idx(2049, labels), "f/notes.txt": b""}


def _entity_calls() -> list[tuple]:
    calls = [
        (make_timestamp(1), "get", "Car", "A", None, None, None),
        (make_timestamp(2), "get", "Car", "A", None, None, None),
        (make_timestamp(2), "insert", "Car", "A", None, "Red", "5"),
        (make_timestamp(2), "insert", "Car", "A", "same instant", "Blue", "6"),
        (make_timestamp(2), "get", "Car", "A", None, None, None),
        (make_timestamp(1, 0, month=3), "insert", "Bike", "A", "new", "Green", "5.0"),
        (make_timestamp(2, month=3), "insert", "Bike", "A", "loses", "Green", "5"),
        (make_timestamp(2, month=3), "insert", "Car", "A", "clashes", "Green", "5"),
        (make_timestamp(9), "insert", "", "", "later", None, "05"),
        (make_timestamp(8), "insert", "", "", "arrives late", None, "5"),
        (make_timestamp(9), "get", "car", "A", None, None, None),
        (make_timestamp(9), "insert", None, "A", "keyless", None, "5"),
        (make_timestamp(9), "get", "Car", None, None, None, None),
        (make_timestamp(1), "INSERT", "Car", "A", "other op", None, "5"),
    ]
    rows = [(call_id, *call) for call_id, call in enumerate(calls)]
    return rows + rows[:6]
