"""Scoring, hyperparameter sweeps and model selection for tabular models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from classmill.functions.general import all_not_null
from classmill.models.logistic import LogisticModel
from classmill.models.tabular_training import LogisticFit, TrainingSet, train_logistic
from classmill.models.tree import TreeModel
from classmill.models.tree_training import train_tree
from classmill.operators.curves import holdout_metrics
from classmill.operators.metrics import CONFUSION_CELLS, with_rates
from classmill.runtime import run_concurrently

TabularModel = LogisticModel | TreeModel

# Default hyperparameter grid.
PENALTIES = (0, 0.01, 0.5, 2.0)
DEPTHS = (1, 3, 5, 10)

COUNT_COLUMNS = "test_rows bigint, test_positives bigint, tp bigint, fp bigint, tn bigint, fn bigint"
AREA_COLUMNS = "au_roc double, au_prc double"


@dataclass(frozen=True)
class Candidate:
    """A model from a sweep, with the tuned ``parameter``, its ``value`` and, for logistic regression, its ``fit``."""

    name: str
    parameter: str
    value: float
    model: TabularModel
    fit: LogisticFit | None = None


def score_table(model: TabularModel, df: DataFrame) -> DataFrame:
    """Score a batch or streaming DataFrame, dropping rows that the model cannot score. No label is required."""
    return model.score(df).filter(col("probability").isNotNull())


def score_with_models(
    models: Sequence[TabularModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score with several models in one scan, returning one ``probability`` row per input row and ``model`` index.

    Only rows that every model can score are kept, so that all models are evaluated on the same records.
    """
    output_cols = [f"_probability_{index}" for index in range(len(models))]
    for model, output_col in zip(models, output_cols):
        df = model.score(df).select(*df.columns, col("probability").alias(output_col))
    probs = array(*output_cols).cast("array<double>")
    return df.filter(all_not_null(output_cols)).select(
        *keep_cols, posexplode(probs).alias("model", "probability")
    )


def sweep_hyperparameters(
    training: TrainingSet,
    penalties: Sequence[float] = PENALTIES,
    depths: Sequence[int] = DEPTHS,
) -> list[Candidate]:
    """Concurrently fit a logistic regression per penalty and the deepest tree, then prune that tree to each depth."""
    tasks = [partial(train_logistic, training, penalty) for penalty in penalties]
    if depths:
        tasks.append(
            partial(train_tree, training.records, training.encoder.roles, max(depths))
        )
    fitted = run_concurrently(training.vectors.sparkSession, *tasks)
    regressions = [
        Candidate(f"reg-{reg}", "reg", float(reg), fit.model, fit)
        for reg, fit in zip(penalties, fitted)
    ]
    trees = [
        Candidate(f"maxd-{depth}", "max_depth", depth, fitted[-1].cut(depth))
        for depth in depths
    ]
    return regressions + trees


def evaluate(
    models: Sequence[TabularModel], holdout: DataFrame
) -> list[dict[str, Any]]:
    """Return each model's confusion counts, rates and exact ROC and PR AUC on one holdout set, in input order."""
    metrics = with_rates(
        holdout_metrics(score_with_models(models, holdout, ["label"]), ["model"])
    )
    count_exprs = {
        "test_rows": col("positives") + col("negatives"),
        "test_positives": col("positives"),
    }
    metrics = metrics.withColumns(count_exprs).drop("positives", "negatives")
    metrics_by_model = {row.model: row.asDict() for row in metrics.collect()}
    empty_metrics = dict.fromkeys(metrics.columns) | dict.fromkeys(
        [*count_exprs, *CONFUSION_CELLS], 0
    )
    return [metrics_by_model.get(index, empty_metrics) for index in range(len(models))]
