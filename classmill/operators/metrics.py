"""Count-based evaluation metrics for binary classifiers.

All functions expect ``label`` and ``probability`` (of label 1) columns. ``by`` lists the grouping columns that
identify a model, so any number of models can be evaluated in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide, when

from classmill.functions.predictions import (
    THRESHOLD,
    is_probability,
    log_loss,
    predicted_label,
)

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scored_df.filter(
        col("label").isin(0, 1) & is_probability(col("probability"))
    )


def _in_confusion_cell(label: int, prediction: int) -> Column:
    probability = col("probability")
    matches_prediction = (
        probability > THRESHOLD if prediction else probability <= THRESHOLD
    )
    return (col("label") == label) & is_probability(probability) & matches_prediction


def _confusion_count_exprs() -> list[Column]:
    return [
        count_if(_in_confusion_cell(*cell)).alias(name)
        for name, cell in CONFUSION_CELLS.items()
    ]


def filter_outcome(scored_df: DataFrame, label: int, prediction: int) -> DataFrame:
    """Return the rows in one confusion matrix cell, using simple comparisons that allow predicate pushdown."""
    return scored_df.filter(_in_confusion_cell(label, prediction))


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn``, ``fn`` and invalid (``ignored``) rows. Also supports streaming DataFrames."""
    counts_df = scored_df.groupBy(*by).agg(
        *_confusion_count_exprs(), count("*").alias("rows")
    )
    return counts_df.select(
        *by, *CONFUSION_CELLS, expr("rows - tp - fp - tn - fn").alias("ignored")
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``accuracy`` to confusion counts; null where the denominator is 0."""
    tp, fp, tn, fn = (col(name) for name in CONFUSION_CELLS)
    return counts_df.withColumns(
        {
            "precision": try_divide(tp, tp + fp),
            "recall": try_divide(tp, tp + fn),
            "accuracy": try_divide(tp + tn, tp + fp + tn + fn),
        }
    )


def compute_classification_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of valid ``records``, their confusion counts and rates, and their mean log ``loss``."""
    probability = col("probability")
    loss = log_loss(when(col("label") == 1, probability).otherwise(1 - probability))
    metric_aggs = [
        count("*").alias("records"),
        *_confusion_count_exprs(),
        avg(loss).alias("loss"),
    ]
    return with_rates(filter_valid_scores(scored_df).groupBy(*by).agg(*metric_aggs))


def slice_predictions(
    scored_df: DataFrame, feature: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Filter to rows where ``feature`` is strictly between the bounds, and add ``prediction``."""
    in_range = (col(feature) > lower_bound) & (col(feature) < upper_bound)
    return scored_df.filter(in_range).withColumn(
        "prediction", predicted_label(col("probability"))
    )


def decision_boundary(
    scored_df: DataFrame, feature: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the decision boundary along a single feature.

    Returns the feature's range for each predicted class (``min_<feature>_0`` through ``max_<feature>_1``) and
    ``boundary``, the midpoint of the gap between them. ``boundary`` is null if the ranges overlap or one is missing.
    """
    value = col(feature)
    probability = col("probability")
    range_aggs = {
        f"{name}_{feature}_{prediction}": agg_func(
            when(predicted_label(probability) == prediction, value)
        )
        for prediction in (0, 1)
        for name, agg_func in (("min", F.min), ("max", F.max))
    }
    valid_df = scored_df.filter(is_probability(probability) & value.isNotNull())
    ranges_df = valid_df.groupBy(*by).agg(
        *[agg_expr.alias(name) for name, agg_expr in range_aggs.items()]
    )
    min_0, max_0, min_1, max_1 = (col(name).cast("double") for name in range_aggs)
    midpoint = when(max_0 < min_1, (max_0 + min_1) / 2).when(
        max_1 < min_0, (max_1 + min_0) / 2
    )
    return ranges_df.withColumn("boundary", midpoint)
