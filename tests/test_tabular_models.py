"""Test logistic regression and decision tree training against exact NumPy reference implementations."""

import math

import numpy as np
import pytest

from classmill.models.selection import evaluate, score_table, sweep_hyperparameters
from classmill.models.storage import ModelNotFoundError, load_model, save_model
from classmill.models.tabular_training import (
    train_logistic,
    train_logistic_on_number,
    build_training_set,
)
from classmill.models.tree import Node, TreeModel
from classmill.models.tree_training import train_tree
from classmill.operators.features import FeatureRoles
from classmill.queries import training
from tests import brute_force
from tests.builders import (
    create_df,
    make_income_model,
    read_stored_rows,
    collect_sorted_rows,
)

COLOUR_ROLES = FeatureRoles.listed(["colour"], [])


@pytest.fixture(scope="module")
def design(data_dir):
    return brute_force.DesignMatrix(read_stored_rows(data_dir, "census_records"))


@pytest.fixture(scope="module")
def tree_design(data_dir):
    return brute_force.DesignMatrix(
        read_stored_rows(data_dir, "census_records"), drop_rarest=False
    )


@pytest.fixture(scope="module")
def colours(spark):
    """Return rows where label 1 is the minority class for every colour: 10% for '', 20% for red and 40% for blue."""
    rows = [
        (colour, int(i < positives))
        for colour, positives in (("", 1), ("red", 2), ("blue", 4))
        for i in range(10)
    ]
    return create_df(spark, "colour string, label int", rows)


def collect_in_design_order(df, design, column):
    values_by_id = dict(df.select("record_id", column).collect())
    assert len(values_by_id) == len(design.records)
    return np.array([values_by_id[record["record_id"]] for record in design.records])


def test_logistic_and_tree_models_predict_positive_rate_per_category(colours):
    training_set = build_training_set(colours, COLOUR_ROLES)
    models = [train_logistic(training_set).model, train_tree(colours, COLOUR_ROLES)]
    for model in models:
        rates = dict(
            score_table(model, colours).select("colour", "probability").collect()
        )
        assert rates == pytest.approx({"": 0.1, "red": 0.2, "blue": 0.4}, abs=1e-4)


@pytest.mark.parametrize(
    "condition", ["false", "label = 0", "label = 1", "colour = 'red'"]
)
def test_sweep_handles_degenerate_training_data(colours, condition):
    training_set = build_training_set(
        colours.filter(condition), COLOUR_ROLES, categories_from=colours
    )
    models = [
        candidate.model
        for candidate in sweep_hyperparameters(
            training_set, penalties=[0, 1.0], depths=[2]
        )
    ]
    assert [metrics["test_rows"] for metrics in evaluate(models, colours)] == [30] * 3


def test_empty_holdout_returns_zero_counts_and_null_metrics(colours):
    [metrics] = evaluate(
        [TreeModel(COLOUR_ROLES, (Node(1, None, None, None, 1, 1),))], colours.limit(0)
    )
    assert (
        metrics["test_rows"],
        metrics["tp"],
        metrics["precision"],
        metrics["au_roc"],
    ) == (0, 0, None, None)


def test_univariate_fit_on_two_values_matches_closed_form(spark):
    train_df = create_df(
        spark,
        "hours int, label int",
        [(10, 1), *[(10, 0)] * 3, (30, 0), *[(30, 1)] * 3],
    )
    model = train_logistic_on_number(train_df, "hours").model
    assert (model.terms[0].weight, model.intercept) == pytest.approx(
        (math.log(3) / 10, -2 * math.log(3)), rel=1e-7
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, 0), (0, 1), (0, 1)], [(40, 1)], [(1, 0), (2**31 - 1, 1)]]
)
def test_univariate_fit_without_unique_optimum_has_finite_weights(spark, rows):
    model = train_logistic_on_number(
        create_df(spark, "hours int, label int", rows), "hours"
    ).model
    assert math.isfinite(model.intercept + model.terms[0].weight)


def test_hours_model_converges_to_maximum_likelihood(spark, data_dir):
    records = [
        row
        for row in read_stored_rows(data_dir, "census_records")
        if row["income"] in ("<=50K", ">50K")
    ]
    valid_rows = [row for row in records if row["hours_per_week"] is not None]
    train_rows = [
        (row["hours_per_week"], row["income"] == ">50K")
        for row in valid_rows
        if brute_force.is_train(row["record_id"])
    ]
    hours, labels = np.array(train_rows).T
    fit = training.train_logistic_hours(spark, data_dir).first()
    residuals = 1 / (1 + np.exp(-fit.intercept - fit.coefficient * hours)) - labels
    assert (fit.train_rows, fit.test_rows) == (
        len(train_rows),
        len(valid_rows) - len(train_rows),
    )
    assert (residuals.mean(), (residuals * hours).mean()) == pytest.approx(
        (0, 0), abs=1e-7
    )
    assert fit.boundary_hours == -fit.intercept / fit.coefficient


def test_unregularized_regression_reaches_minimum_log_loss(spark, data_dir, design):
    _, min_loss, expected_probs = design.best_logistic()
    probs = collect_in_design_order(
        training.train_logistic(spark, data_dir), design, "probability"
    )
    assert -np.log(
        np.where(design.y, probs, 1 - probs)[design.train]
    ).mean() == pytest.approx(min_loss, abs=1e-4)
    assert design.holdout_areas(probs) == pytest.approx(
        design.holdout_areas(expected_probs), abs=2e-3
    )


def test_coefficients_match_reference_solution(spark, data_dir, design):
    expected, _, _ = design.best_logistic(reg=0.01)
    actual = dict(training.model_coefficients(spark, data_dir).collect())
    assert actual.keys() == expected.keys()
    for term, stddev in zip(
        ["intercept", *design.terms], [1, *design.x[design.train].std(axis=0)]
    ):
        assert abs(actual[term] - expected[term]) <= (
            5e-4 / stddev if stddev else 0
        ), term


def test_regularization_sweep_matches_reference_objective_and_metrics(
    spark, data_dir, design
):
    rows = training.sweep_regularization(spark, data_dir).collect()
    assert [row.reg for row in rows] == [0, 0.01, 0.5, 2]
    for row in rows:
        _, min_loss, expected_probs = design.best_logistic(row.reg)
        assert row.objective == pytest.approx(min_loss, abs=1e-4)
        assert (row.au_roc, row.au_prc) == pytest.approx(
            design.holdout_areas(expected_probs), abs=2e-3
        )
        assert (
            row.tp + row.fp + row.tn + row.fn == row.test_rows == (~design.train).sum()
        )
        assert row.tp + row.fn == row.test_positives == design.y[~design.train].sum()


def test_tree_predicts_leaf_positive_rates_and_matches_reference_gini(
    spark, data_dir, tree_design
):
    result_df = training.train_tree(spark, data_dir)
    leaves, probs = (
        collect_in_design_order(result_df, tree_design, column)
        for column in ("leaf", "probability")
    )
    assert len(set(leaves)) <= 8
    for leaf in set(leaves):
        assert np.allclose(
            probs[leaves == leaf],
            tree_design.y[(leaves == leaf) & tree_design.train].mean(),
        )
    gini, expected_gini = (
        (2 * p * (1 - p))[tree_design.train].mean()
        for p in (probs, tree_design.greedy_tree(3))
    )
    assert gini == pytest.approx(expected_gini, abs=2e-3)


def test_deeper_trees_reduce_gini_and_match_reference_auc(spark, data_dir, tree_design):
    rows = training.sweep_depth(spark, data_dir).collect()
    assert [row.max_depth for row in rows] == [1, 3, 5, 10]
    assert [row.train_gini for row in rows] == sorted(
        (row.train_gini for row in rows), reverse=True
    )
    for row in rows:
        expected_auc, _ = tree_design.holdout_areas(
            tree_design.greedy_tree(row.max_depth)
        )
        assert 1 < row.leaves <= 2**row.max_depth
        assert row.au_roc == pytest.approx(expected_auc, abs=0.02)


def test_pruned_tree_matches_tree_trained_to_same_depth(colours):
    assert train_tree(colours, COLOUR_ROLES, max_depth=4).cut(1) == train_tree(
        colours, COLOUR_ROLES, max_depth=1
    )


def test_tree_finds_predictive_category_in_high_cardinality_feature(spark):
    columns = (
        "if(id < 40, 'rare', string(id)) AS name",
        "id % 7 AS n",
        "int(id < 40) AS label",
    )
    train_df = spark.range(300_000).selectExpr(*columns)
    root, true_child, false_child = train_tree(
        train_df, FeatureRoles.listed(["name"], ["n"])
    ).nodes
    assert (root.category, true_child.positives, false_child.negatives) == (
        "rare",
        40,
        299_960,
    )


def test_scores_with_full_tree_of_depth_twelve(spark):
    positions = [(level, i) for level in range(12) for i in range(2**level)]
    split_nodes = [
        Node(2**level + i, "id", None, (i + 0.5) * 2 ** (12 - level) - 1, 1, 1)
        for level, i in positions
    ]
    leaves = [Node(4096 + i, None, None, None, 1, 1) for i in range(4096)]
    model = TreeModel(FeatureRoles.listed([], ["id"]), (*split_nodes, *leaves))
    assert collect_sorted_rows(model.score(spark.range(4096)).select("id", "leaf")) == [
        (i, 4096 + i) for i in range(4096)
    ]


def test_save_overwrites_model_and_load_requires_only_path(spark, tmp_path):
    for model in (
        TreeModel(COLOUR_ROLES, (Node(1, None, None, None, 3, 1),)),
        make_income_model(),
    ):
        save_model(spark, model, str(tmp_path / "model"))
        assert load_model(spark, str(tmp_path / "model")) == model
    spark.range(1).write.parquet(str(tmp_path / "table"))
    for name in ("absent", "table"):
        with pytest.raises(ModelNotFoundError):
            load_model(spark, str(tmp_path / name))


def test_reloaded_model_scores_match_fitted_model(spark, data_dir):
    rows = training.model_save_reload(spark, data_dir).collect()
    assert not any(brute_force.is_train(row.record_id) for row in rows)
    assert all(row.fitted_probability == row.loaded_probability for row in rows)
    assert (
        brute_force.compute_auc_metrics(
            [row.label for row in rows], [row.loaded_probability for row in rows]
        )[0]
        > 0.8
    )
