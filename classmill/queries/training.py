"""Queries that train income classifiers on the census table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from classmill.models import tabular_training, tree_training
from classmill.models.selection import (
    AREA_COLUMNS,
    COUNT_COLUMNS,
    DEPTHS,
    PENALTIES,
    Candidate,
    evaluate,
    score_table,
    sweep_hyperparameters,
)
from classmill.models.storage import load_model, save_model
from classmill.models.tabular_training import build_training_set
from classmill.operators.features import CENSUS_FEATURES
from classmill.operators.splits import holdout_rows, split_sizes, train_rows
from classmill.plans import income
from classmill.runtime import new_scratch_uri, create_local_dataframe
from classmill.sources.datasets import read_table
from classmill.tracking.workspace import Workspace


def _read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.label_and_split(read_table(spark, data_dir, "census_records"))


def _sweep_and_evaluate(
    labelled_df: DataFrame, penalties: Sequence[float], depths: Sequence[int]
) -> list[tuple[Candidate, dict[str, Any]]]:
    training_set = build_training_set(
        train_rows(labelled_df), CENSUS_FEATURES, categories_from=labelled_df
    )
    candidates = sweep_hyperparameters(training_set, penalties, depths)
    return list(
        zip(
            candidates,
            evaluate(
                [candidate.model for candidate in candidates], holdout_rows(labelled_df)
            ),
        )
    )


def train_logistic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on weekly hours only; return split sizes, coefficients and the decision boundary."""
    census_df = read_table(spark, data_dir, "census_records").select(
        "record_id", "hours_per_week", "income"
    )
    labelled_df = income.label_and_split(census_df)
    model = tabular_training.train_logistic_on_number(
        train_rows(labelled_df), "hours_per_week"
    ).model
    weight = model.terms[0].weight
    split_counts = split_sizes(labelled_df)
    row = {
        "train_rows": split_counts["train"],
        "test_rows": split_counts["test"],
        "coefficient": weight,
        "intercept": model.intercept,
        "boundary_hours": -model.intercept / weight if weight else None,
    }
    schema = "train_rows bigint, test_rows bigint, coefficient double, intercept double, boundary_hours double"
    return create_local_dataframe(spark, [row], schema)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularized logistic regression on all features and score every labelled record."""
    labelled_df = _read_labelled_records(spark, data_dir)
    training_set = build_training_set(
        train_rows(labelled_df), CENSUS_FEATURES, categories_from=labelled_df
    )
    model = tabular_training.train_logistic(training_set).model
    return model.score(labelled_df).select(
        "record_id", "split", "label", "probability", "prediction"
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients of a lightly regularized logistic regression, by feature and category."""
    labelled_df = _read_labelled_records(spark, data_dir)
    training_set = build_training_set(
        train_rows(labelled_df), CENSUS_FEATURES, categories_from=labelled_df
    )
    return tabular_training.train_logistic(training_set, reg=0.01).coefficients()


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree with maximum depth 3 and return the leaf and prediction for every labelled record."""
    labelled_df = _read_labelled_records(spark, data_dir)
    model = tree_training.train_tree(
        train_rows(labelled_df), CENSUS_FEATURES, max_depth=3
    )
    return model.score(labelled_df).select(
        "record_id", "split", "label", "leaf", "probability", "prediction"
    )


def sweep_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regressions at four regularization strengths and evaluate them on the same holdout set."""
    rows = [
        {"reg": candidate.value, "objective": candidate.fit.objective} | metrics
        for candidate, metrics in _sweep_and_evaluate(
            _read_labelled_records(spark, data_dir), PENALTIES, depths=()
        )
    ]
    return create_local_dataframe(
        spark, rows, f"reg double, objective double, {COUNT_COLUMNS}, {AREA_COLUMNS}"
    )


def sweep_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit decision trees at four maximum depths and evaluate them on the same holdout set."""
    rows = [
        {
            "max_depth": tree.value,
            "leaves": len(tree.model.leaves),
            "train_gini": tree.model.train_gini,
        }
        | metrics
        for tree, metrics in _sweep_and_evaluate(
            _read_labelled_records(spark, data_dir), penalties=(), depths=DEPTHS
        )
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"max_depth int, leaves int, train_gini double, {COUNT_COLUMNS}, {AREA_COLUMNS}",
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities before and after a save/load round trip. The reloaded model gets no labels."""
    labelled_df = _read_labelled_records(spark, data_dir)
    model_dir = new_scratch_uri(spark, "model")
    training_set = build_training_set(train_rows(labelled_df), CENSUS_FEATURES)
    fitted_model = tabular_training.train_logistic(training_set).model
    save_model(spark, fitted_model, model_dir)
    original_score = struct(
        "record_id", "label", col("probability").alias("fitted_probability")
    )
    unlabelled_df = score_table(fitted_model, holdout_rows(labelled_df)).select(
        original_score.alias("before"), *CENSUS_FEATURES.columns
    )
    rescored_df = score_table(load_model(spark, model_dir), unlabelled_df)
    return rescored_df.select(
        "before.*", col("probability").alias("loaded_probability"), "prediction"
    )


def select_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled records with the best of four logistic regressions and four decision trees."""
    return income.select_and_score(
        Workspace.fresh(spark), read_table(spark, data_dir, "census_records"), "income"
    )
