"""Tests for JSON requests, using Python's parser as the reference. All payloads, valid or malformed, are synthetic."""

import json
import math
import random
from datetime import date

import pytest

from classmill.models.request_scoring import score_records
from classmill.models.tree import Node, TreeModel
from classmill.operators.features import CENSUS_FEATURES
from classmill.operators.requests import (
    format_replies,
    parse_picture_requests,
    parse_requests,
)
from classmill.plans import serving
from classmill.queries.requests import write_audit_trail
from classmill.sources.datasets import read_table
from classmill.tracking.registry import RegisteredModel, load_registered
from tests.brute_force import score_record, strict_json
from tests.builders import (
    PERSON,
    make_timestamp,
    create_df,
    make_income_model,
    make_image_payload,
    read_stored_rows,
    collect_sorted_rows,
)

RECORD = json.dumps(PERSON)

EDGE_CASE_VALUES = [
    *(
        '"',
        '" ',
        ' "" ',
        "\\",
        '\\" ',
        "a\\",
        " ",
        "",
        "5",
        "true",
        "null",
        "NaN",
        "{}",
        "[1]",
        "\u0000",
        "\U0001f600",
    ),
    *(5, -0.5, 1e30, 10**30, True, None, [], ["x"], {"a": '" b'}),
]

EDGE_CASE_PAYLOADS = [
    *(
        f"[{RECORD}] trailing",
        f"[{RECORD}]]",
        f"[{RECORD}],[1]",
        f"[{RECORD}][]",
        f"[{RECORD},]",
        f"﻿[{RECORD}]",
    ),
    *(
        "[{'age': 1}]",
        "[NaN]",
        "[-Infinity]",
        "[01]",
        "[1/**/]",
        '["a\tb"]',
        "null",
        '""',
        "5",
    ),
    f" \n[ {RECORD} ]\r\n",
    f'[{RECORD[:-1]}, "age": "last", "sex": 1, "sex": "F"}}, {RECORD[:-1]}, "age": null}}, {RECORD[:-1]}, "Age": []}}]',
    f'[{RECORD[:-1]}, "\\u0061ge": 41, " age": "other key", "race": "\\u0022 \\u0041"}}]',
    json.dumps([RECORD, *EDGE_CASE_VALUES]),
    json.dumps(
        [
            PERSON | {name: value}
            for name in ("age", "sex")
            for value in EDGE_CASE_VALUES
        ]
    ),
    json.dumps(
        [PERSON | {"sex": value} for value in EDGE_CASE_VALUES],
        ensure_ascii=False,
        separators=(",", ":"),
    ),
]


def generate_mutated_payloads(count):
    rng = random.Random(0)
    base_payload = json.dumps([PERSON | {"note": ['a\\" b', "\\"]}, "x", 1.5])
    for _ in range(count):
        offset = rng.randrange(len(base_payload))
        token = rng.choice(['"', "\\", '\\"', ",", "]", "}", " ", "0", ""])
        yield base_payload[:offset] + token + base_payload[offset + rng.randrange(2) :]


@pytest.fixture(scope="module")
def payloads():
    return [*EDGE_CASE_PAYLOADS, *generate_mutated_payloads(2000)]


def create_requests_df(spark, payloads):
    return create_df(
        spark,
        "score_requests",
        [
            (request_id, make_timestamp(1), 1, 1, payload)
            for request_id, payload in enumerate(payloads)
        ],
    )


def parse_payload_elements(payloads):
    documents = enumerate(map(strict_json, payloads))
    arrays = {
        request_id: items for request_id, items in documents if isinstance(items, list)
    }
    return {
        (request_id, pos): item
        for request_id, items in arrays.items()
        for pos, item in enumerate(items)
    }


def test_parsed_features_match_strict_json_types(spark, payloads):
    def get_typed_feature(element, name):
        value = element.get(name) if isinstance(element, dict) else None
        if name in CENSUS_FEATURES.text:
            return value if isinstance(value, str) else None
        return float(value) if type(value) in (int, float) else None

    elements = parse_payload_elements(payloads)
    expected = [
        (*key, *(get_typed_feature(item, name) for name in CENSUS_FEATURES.columns))
        for key, item in elements.items()
    ]
    assert (
        collect_sorted_rows(
            parse_requests(create_requests_df(spark, payloads), CENSUS_FEATURES)
        )
        == expected
    )


def test_every_record_has_score_or_rejection_reason_and_retains_input(spark, payloads):
    model = make_income_model()
    elements = parse_payload_elements(payloads)
    rows = score_records(model, create_requests_df(spark, payloads)).collect()
    assert {row.request_id for row in rows} == set(range(len(payloads)))
    assert sum(row.pos >= 0 for row in rows) == len(elements)
    for row in rows:
        if row.pos < 0:
            payload = payloads[row.request_id]
            assert (row.input_json, row.reason) == (
                payload,
                None if strict_json(payload) == [] else "malformed",
            )
        else:
            element = elements[row.request_id, row.pos]
            assert (row.margin, row.reason, row.feature) == score_record(
                element, model.intercept, model.terms
            )
            assert json.loads(row.input_json) == element


def test_reply_to_large_request_preserves_record_order(spark):
    # Use enough records that duplicating the payload per element would run out of memory.
    hours = random.Random(0).choices([20, 60, None], k=30_000)
    requests_df = create_requests_df(
        spark, [json.dumps([PERSON | {"hours_per_week": value} for value in hours])]
    )
    reply = format_replies(
        score_records(make_income_model(), requests_df).repartition(5)
    ).first()
    assert reply.result == ",".join(
        "1.0" if value == 60 else "0.0" for value in hours if value
    )
    assert reply.skipped == [pos for pos, value in enumerate(hours) if value is None]
    assert json.loads(reply.reply) == {"result": reply.result}


def test_tree_model_scores_requests_with_unseen_categories(spark):
    nodes = (
        Node(1, "sex", "F", None, 2, 2),
        Node(2, None, None, None, 0, 2),
        Node(3, None, None, None, 2, 0),
    )
    requests_df = create_requests_df(
        spark, [json.dumps([PERSON, PERSON | {"sex": "?"}, PERSON | {"age": None}])]
    )
    reply = format_replies(
        score_records(TreeModel(CENSUS_FEATURES, nodes), requests_df)
    ).first()
    assert (reply.result, reply.skipped) == ("1.0,0.0", [2])


def test_duplicate_image_key_uses_last_value(spark):
    payloads = [
        '{"imagebase64": 1, "imagebase64": "QQ=="}',
        '{"imagebase64": "QQ==", "imagebase64": 1}',
    ]
    payloads += ['"{}"', "{},{}"]
    parsed_df = parse_picture_requests(create_requests_df(spark, payloads)).select(
        "request_id", "status", "content"
    )
    assert collect_sorted_rows(parsed_df) == [
        (0, "ok", b"A"),
        (1, "no_image", None),
        (2, "malformed", None),
        (3, "malformed", None),
    ]


def test_parses_large_image_request(spark):
    parsed_df = parse_picture_requests(
        create_requests_df(spark, [make_image_payload(bytes(16_000_000))])
    )
    assert collect_sorted_rows(parsed_df.selectExpr("status", "length(content)")) == [
        ("ok", 16_000_000)
    ]


def test_audit_trail_contains_every_record_with_its_prediction(spark, data_dir):
    model = load_registered(read_table(spark, data_dir, "model_registry"), "income")
    requests_by_id = {
        row["request_id"]: row for row in read_stored_rows(data_dir, "score_requests")
    }
    documents = {
        key: strict_json(row["payload"]) for key, row in requests_by_id.items()
    }
    arrays = {
        key: items
        for key, items in documents.items()
        if isinstance(items, list) and items
    }
    audit_rows = write_audit_trail(spark, data_dir).collect()
    expected_keys = [
        (key, pos)
        for key in requests_by_id
        for pos in (range(len(arrays[key])) if key in arrays else [-1])
    ]
    assert sorted((row.request_id, row.pos) for row in audit_rows) == sorted(
        expected_keys
    )
    for row in audit_rows:
        assert (row.model_name, row.model_version, row.run_id) == (
            "income",
            model.version,
            model.run_id,
        )
        assert row.audit_date == requests_by_id[row.request_id]["received_at"].date()
        element = arrays[row.request_id][row.pos] if row.pos >= 0 else None
        margin, _, _ = score_record(element, model.model.intercept, model.model.terms)
        expected = (
            (None, None)
            if margin is None
            else (pytest.approx(1 / (1 + math.exp(-margin))), int(margin > 0))
        )
        assert (row.probability, row.prediction) == expected


def test_serve_is_idempotent_per_request_and_model_version(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    model_v1, model_v2 = (
        RegisteredModel("income", version, 7, make_income_model()) for version in (1, 2)
    )
    requests_df = create_requests_df(spark, [f"[{RECORD}, 1]", "broken", f"[{RECORD}]"])
    serving.serve(model_v1, requests_df.filter("request_id < 2"), str(tmp_path))
    serving.serve(model_v1, requests_df.union(requests_df), str(tmp_path))
    serving.serve(model_v2, requests_df.filter("request_id = 2"), str(tmp_path))

    audit_df = serving.AUDIT.read(spark, str(tmp_path))
    audit_keys = collect_sorted_rows(
        audit_df.select("model_version", "request_id", "pos")
    )
    assert audit_keys == [(1, 0, 0), (1, 0, 1), (1, 1, -1), (1, 2, 0), (2, 2, 0)]
    assert collect_sorted_rows(audit_df.select("audit_date").distinct()) == [
        (date(2024, 1, 1),)
    ]
    assert (tmp_path / "audit" / "model_name=income" / "audit_date=2024-01-01").is_dir()
    rejects_df = serving.REJECTS.read(spark, str(tmp_path)).select(
        "reason", "input_json"
    )
    assert collect_sorted_rows(rejects_df) == [
        ("malformed", "broken"),
        ("not_object", "1"),
    ]
    assert serving.read_replies(spark, str(tmp_path), model_v1).count() == 3


def test_smoke_test_rejects_broken_model(spark):
    serving.smoke_test_model(spark, make_income_model())
    with pytest.raises(RuntimeError, match="trial request"):
        serving.smoke_test_model(spark, make_income_model(intercept=math.nan))
