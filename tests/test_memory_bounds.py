"""Tests that lower memory limits change a job's execution strategy without changing its results."""

import json

import pytest

from classmill.models.request_scoring import (
    replay,
    score_by_version,
    score_records,
    find_unseen_categories,
)
from classmill.models.tabular_training import train_logistic, build_training_set
from classmill.operators import categories
from classmill.operators.features import FeatureRoles
from classmill.queries import requests, scoring
from classmill.sources.datasets import read_table
from classmill.tracking import registry
from tests.builders import make_timestamp, create_df, collect_sorted_rows

ROLES = FeatureRoles.listed(["town", "kind"], ["amount"])


@pytest.fixture(scope="module")
def people(spark):
    town_expr = "if(id % 3 = 0, 'capital', string(id % 40)) AS town"
    label_expr = "int(pmod(hash(id), 100) < 20 + id % 40) AS label"
    return spark.range(3000).selectExpr(
        "id", town_expr, "string(id % 7 % 2) AS kind", "id % 11 AS amount", label_expr
    )


@pytest.fixture(scope="module")
def fits(people):
    """Fit the same logistic regression twice: with all categories in memory, and with at most eight."""
    full_fit = train_logistic(build_training_set(people, ROLES), reg=0.01)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(categories, "MAX_HELD_CATEGORIES", 8)
        return full_fit, train_logistic(build_training_set(people, ROLES), reg=0.01)


def collect_margins(model, people):
    return dict(model.score(people).select("id", "margin").collect())


def test_rare_categories_get_their_own_coefficients(people, fits):
    full_fit, bounded_fit = fits
    assert (bounded_fit.model.rare_features, full_fit.model.rare_features) == (
        ("town",),
        (),
    )
    assert len(bounded_fit.model.terms) < 9 < len(full_fit.model.terms)
    assert dict(bounded_fit.coefficients().collect()) == pytest.approx(
        dict(full_fit.coefficients().collect()), abs=1e-6
    )
    assert collect_margins(bounded_fit.model, people) == pytest.approx(
        collect_margins(full_fit.model, people), abs=1e-6
    )
    assert (
        bounded_fit.model.score(people).columns == full_fit.model.score(people).columns
    )


def test_request_scoring_is_independent_of_category_limit(spark, fits):
    towns = ["capital", "unheard of", None, *map(str, range(40))]
    records = [
        {"town": town, "kind": kind, "amount": 3}
        for town in towns
        for kind in ("0", "unheard of")
    ]
    requests_df = create_df(
        spark,
        "score_requests",
        [
            (version, make_timestamp(1), 1, version, json.dumps(records))
            for version in (1, 2, 3)
        ],
    )

    def collect_results(model):
        model_batches = [{1: model, 2: fits[0].model}]
        return [
            collect_sorted_rows(
                score_records(model, requests_df).select(
                    "request_id", "pos", "prediction", "reason", "feature"
                )
            ),
            collect_sorted_rows(find_unseen_categories(model, requests_df)),
            collect_sorted_rows(score_by_version(model_batches, ROLES, requests_df)),
            collect_sorted_rows(replay(model_batches, model, requests_df)),
        ]

    assert collect_results(fits[1].model) == collect_results(fits[0].model)


@pytest.mark.parametrize(
    "query",
    [
        scoring.compare_income_models,
        requests.score_requests_by_version,
        requests.replay_requests,
    ],
)
def test_results_are_independent_of_model_batch_size(
    spark, data_dir, monkeypatch, query
):
    expected = collect_sorted_rows(query(spark, data_dir))
    monkeypatch.setattr(registry, "LOADED_BYTES", 1)
    assert collect_sorted_rows(query(spark, data_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_model_batches_respect_byte_limit(spark, data_dir, monkeypatch):
    registry_df = read_table(spark, data_dir, "model_registry")
    monkeypatch.setattr(registry, "LOADED_BYTES", 3 * 2**20)
    batch_sizes = [len(batch) for batch in registry.load_models_in_batches(registry_df)]
    assert sum(batch_sizes) == registry_df.count() and max(batch_sizes) == 3
