"""Test report queries on small synthetic tables against hand-calculated expected values."""

import json
import math
from datetime import UTC, date, datetime
from hashlib import md5

import pytest

from classmill.models.tree import Node, TreeModel
from classmill.operators.features import CENSUS_FEATURES
from classmill.queries import (
    census,
    deliveries,
    entities,
    evaluation,
    picture_evaluation,
    pictures,
    requests,
    runs,
    scoring,
)
from classmill.tracking.registry import register_model
from tests.builders import (
    CSV_HEADER,
    PERSON,
    make_timestamp,
    csv_line,
    make_income_model,
    collect_sorted_rows,
    write_tables,
)


def make_person(hours, workclass="Company"):
    return PERSON | {"hours_per_week": hours, "workclass": workclass}


def make_census_record(record_id, income, *person_args):
    return record_id, *make_person(*person_args).values(), income


def one_hot(class_index):
    return [float(i == class_index) for i in range(10)]


MIXED_REQUEST = (
    1,
    make_timestamp(1),
    10,
    1,
    json.dumps(
        [
            make_person(40),
            make_person(50),
            make_person(40, "Farm"),
            make_person(40, "Mine"),
            5,
        ]
    ),
)

TABLES = {
    "census_records": [
        make_census_record(1, "<=50K", 40),
        make_census_record(2, ">50K", 50),
        make_census_record(3, ">50K", 60, "Farm"),
        make_census_record(4, None, 60),
        make_census_record(5, ">50K", None, "?"),
    ],
    "census_files": [
        (
            "a.csv",
            make_timestamp(1),
            "\n".join(
                [
                    CSV_HEADER,
                    csv_line(1, age=""),
                    csv_line(2**31, fnlwgt="1.5"),
                    "1, short",
                    "",
                ]
            ),
        ),
        (
            "b.csv",
            make_timestamp(1),
            "\r\n".join(['a-b, "a_b" ,,x-', csv_line(3, capital_gain="?")]),
        ),
        ("c.csv", make_timestamp(1), CSV_HEADER),
        ("d.csv", make_timestamp(1), " \t\n"),
    ],
    "score_requests": [
        MIXED_REQUEST,
        MIXED_REQUEST,
        (
            2,
            make_timestamp(1, 23),
            10,
            1,
            json.dumps(
                [
                    make_person(30, "Farm"),
                    make_person(40, "Farm") | {"sex": "f", "age": None},
                ]
            ),
        ),
        (3, make_timestamp(2), None, 2, json.dumps([make_person(40), make_person(30)])),
        (4, make_timestamp(2), 11, 2, "{}"),
        (5, make_timestamp(2), 11, 9, "{"),
        (6, make_timestamp(2), 12, None, "[]"),
    ],
    "run_log": [
        (1, 71, None, "income", "release", make_timestamp(1), "au_roc", 0.6, None),
        (2, 71, None, "income", "release", make_timestamp(1), "au_roc", 0.7, None),
        (3, 72, None, "income", "release", make_timestamp(2), "au_roc", math.nan, None),
        (4, 72, None, "income", "release", make_timestamp(1), "au_roc", 0.9, None),
    ],
    "holdout_scores": [
        (1, 1, 0, 0.5),
        (1, 2, 0, 0.75),
        (1, 2, 0, 0.75),
        (1, 3, 1, 0.75),
        (1, 4, 1, 1.0),
        (1, 5, None, 0.9),
        (2, 1, 0, 0.6),
        (2, 2, 0, 0.2),
        (2, 3, 0, 0.6),
        (2, 4, 0, math.nan),
        (3, 3, 1, 0.1),
    ],
    "entity_calls": [
        (1, make_timestamp(2), "insert", "Car", "A", "later", "red", "7"),
        (2, make_timestamp(1), "insert", "Car", "A", "first", None, "5"),
        (3, make_timestamp(1), "insert", "Car", "A", "tied", "red", "7"),
        (4, make_timestamp(1), "insert", "Bike", "A", None, "blue", "5"),
        (5, make_timestamp(1), "insert", "", "", "blank", "green", "5.0"),
        (6, make_timestamp(1), "get", "Car", "A", None, None, None),
        (6, make_timestamp(1), "get", "Car", "A", None, None, None),
        (7, make_timestamp(3), "get", "Car", "A", None, None, None),
        (8, make_timestamp(3), "get", "", "", None, None, None),
        (9, make_timestamp(3), "get", "car", "A", None, None, None),
        (10, make_timestamp(3), "get", None, "A", None, None, None),
    ],
    "picture_tensors": [
        (1, "train", 1, 1, 3, [0, 51, 255], 9),
        (2, "train", 1, 1, 3, [0, 51, 255], 10),
        (3, "Train", 2, 1, 1, [102, 204], None),
    ],
    "picture_scores": [
        (1, 1, 1, "test", 0, one_hot(9)),
        (1, 2, 1, "test", 0, one_hot(3)),
        (1, 2, 1, "test", 0, [0.5, 0.5, *[0.0] * 8]),
        (1, 2, 2, "test", 0, one_hot(0)),
        (1, 2, 3, "test", 5, one_hot(3)),
        (1, 3, 4, "train", 0, one_hot(0)),
        (1, 3, 5, "test", 0, [1.0]),
        *[(2, 1, picture_id, "test", 1, one_hot(1)) for picture_id in range(150)],
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query on the example tables and collects its sorted rows.

    Income model v1 predicts 1 above 45 hours and has the "Farm" category; v2 predicts 1 above 35 hours and has "Mine".
    """
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("worked"), **TABLES)
    leaves = Node(2, None, None, None, 3, 1), Node(3, None, None, None, 1, 3)
    stump = (Node(1, "hours_per_week", None, 45.0, 4, 4), *leaves)
    models = [
        ("income", make_income_model(-4.5, ["Farm"])),
        ("income", make_income_model(-3.5, ["Mine"])),
    ]
    for run_id, (name, model) in enumerate(
        [*models, ("stump", TreeModel(CENSUS_FEATURES, stump))], start=71
    ):
        register_model(
            spark, f"{tables_dir}/model_registry.parquet", name, run_id, model
        )

    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return lambda query: [
        tuple(map(to_utc, row)) for row in collect_sorted_rows(query(spark, tables_dir))
    ]


def test_describe_table(result):
    rows = {row[0]: row[1:] for row in result(census.describe_table)}
    assert len(rows) == 16
    assert [
        rows[name] for name in ("record_id", "workclass", "hours_per_week", "income")
    ] == [
        (0, "bigint", 5, 16, 0),
        (2, "string", 5, 16, 0),
        (13, "int", 5, 16, 1),
        (15, "string", 5, 16, 1),
    ]


def test_describe_splits(result):
    assert result(pictures.describe_splits) == [
        ("Train", 2, 1, 1, 1, 0),
        ("train", 1, 1, 3, 2, 1),
    ]


def test_prepare_picture_tensors(result):
    assert result(pictures.prepare_picture_tensors) == [
        (1, "train", pytest.approx([0, 0.2, 1]), one_hot(9)),
        (2, "train", pytest.approx([0, 0.2, 1]), None),
        (3, "Train", pytest.approx([0.4, 0.8]), None),
    ]


def test_normalize_column_names(result):
    rows = result(deliveries.normalize_column_names)
    assert (len(rows), rows[0]) == (36, ("a.csv", 0, "record-id", "record_id", False))
    assert [row[1:] for row in rows[16:20]] == [
        (0, "a-b", "a_b", True),
        (1, "a_b", "a_b", True),
        (2, "", "", False),
        (3, "x-", "x_", False),
    ]


def test_infer_csv_schema(result):
    rows = result(deliveries.infer_csv_schema)
    assert [rows[position] for position in (0, 1, 3, 11, 15)] == [
        (0, "record_id", "bigint", 3, 0),
        (1, "age", "int", 3, 1),
        (3, "fnlwgt", "double", 3, 0),
        (11, "capital_gain", "string", 3, 0),
        (15, "income", "string", 3, 0),
    ]


def test_compare_income_models(result):
    # Only records 1 and 2 can be scored by every model. Their margins are -0.5 and 0.5 for v1, and 0.5 and 1.5 for v2.
    assert result(scoring.compare_income_models) == [
        ("income", 1, 2, 1, 0, 1, 0, 1.0, pytest.approx(0.474077), False),
        (
            "income",
            2,
            2,
            1,
            1,
            0,
            0,
            0.5,
            pytest.approx((0.974077 + 0.201413) / 2),
            False,
        ),
        ("stump", 1, 2, 1, 0, 1, 0, 1.0, pytest.approx(math.log(4 / 3)), True),
    ]


def test_score_requests_by_version(result):
    assert result(requests.score_requests_by_version) == [
        (1, 1, "0.0,1.0,1.0", None),
        (2, 1, "0.0", None),
        (3, 2, "1.0,0.0", None),
        (4, 2, None, "malformed"),
        (5, 9, None, "no_model"),
        (6, None, None, "no_model"),
    ]


def test_replay_requests(result):
    assert result(requests.replay_requests) == [
        (1, 7, 2, 2, 1, 1, 0),
        (2, 2, 2, 0, 0, 0, 0),
    ]


def test_unseen_category_report(result):
    assert result(requests.unseen_category_report) == [
        ("sex", "f", 1, 1, make_timestamp(1, 23), make_timestamp(1, 23)),
        ("workclass", "Farm", 3, 2, make_timestamp(1), make_timestamp(1, 23)),
    ]


def test_audit_lineage(result):
    assert [(*row[:5], row[6]) for row in result(runs.audit_lineage)] == [
        (date(2024, 1, 1), 1, 2, 1, 71, 0.7),
        (date(2024, 1, 2), None, 1, 1, None, None),
        (date(2024, 1, 2), 2, 2, 1, 72, None),
        (date(2024, 1, 2), 9, 1, 1, None, None),
    ]


def test_model_registration(result):
    assert [(*row[:2], *row[3:]) for row in result(runs.model_registration_job)] == [
        ("income", 1, "spar", "regression", "71", False, 0.7, None),
        ("income", 2, "spar", "regression", "72", True, None, None),
        ("stump", 1, "spar", "regression", "73", True, None, None),
    ]


def test_filter_outcome(result):
    assert result(evaluation.filter_outcome) == [
        (1, 2, 0.75),
        (1, 2, 0.75),
        (2, 1, 0.6),
        (2, 3, 0.6),
    ]


def test_decision_boundary(result):
    assert result(evaluation.decision_boundary) == [
        (1, 40, 40, 50, 60, 45.0),
        (2, 50, 50, 40, 60, None),
        (3, 60, 60, None, None, None),
    ]


def test_curve_points(result):
    assert result(evaluation.curve_points) == [
        (1, 0.5, 2, 3, 0.4, 1.0, 1.0),
        (1, 0.75, 2, 2, 0.5, 1.0, 2 / 3),
        (1, 1.0, 1, 0, 1.0, 0.5, 0.0),
        (2, 0.2, 0, 3, 0.0, None, 1.0),
        (2, 0.6, 0, 2, 0.0, None, 2 / 3),
        (3, 0.1, 1, 0, 1.0, 1.0, None),
    ]


def test_lookup_entities(result):
    assert result(entities.lookup_entities) == [
        ("", "", "blank", "green", "5.0", 1),
        ("Car", "A", "first", None, "5", 2),
    ]


def test_filter_entities(result):
    assert result(entities.filter_entities) == [
        ("Bike", "A", None),
        ("Car", "A", "first"),
    ]


def test_query_stored_entities(result):
    assert result(entities.query_stored_entities) == [
        ("filter", "Bike", "A", True, None, "blue", "5"),
        ("filter", "Car", "A", True, "first", None, "5"),
        ("get", "", "", True, "blank", "green", "5.0"),
        ("get", "Car", "A", True, "first", None, "5"),
        ("get", "car", "A", False, None, None, None),
    ]


def test_class_confusion_matrix(result):
    assert result(picture_evaluation.class_confusion_matrix) == [
        (1, 0, 0, 2, 2, 2 / 3),
        (1, 0, 3, 2, 1, 1 / 3),
        (1, 5, 3, 2, 1, 1.0),
        (2, 1, 1, 1, 150, 1.0),
    ]


def test_sample_predictions_for_review(result):
    rows = result(picture_evaluation.sample_predictions_for_review)
    assert [row[3:] for row in rows[:3]] == [
        ("airplane", False),
        ("airplane", False),
        ("cat", True),
    ]
    sampled_ids = sorted(
        range(150),
        key=lambda picture_id: md5(f"122423:{picture_id}".encode()).hexdigest(),
    )[:100]
    assert rows[3:] == sorted(
        (2, picture_id, rank, "automobile", False)
        for rank, picture_id in enumerate(sampled_ids, 1)
    )
