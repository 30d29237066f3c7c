"""Evaluation of multiclass classifiers from ``label`` and ``probabilities`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, struct, when

from classmill.functions.general import seeded_digest
from classmill.functions.predictions import (
    class_name,
    is_valid_class,
    is_distribution,
    log_loss,
    top_class,
)
from classmill.operators.ordering import top_per_group
from classmill.schemas import SEED


def get_valid_predictions(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Filter to rows with a valid label and one probability per class, and add ``prediction``."""
    probabilities = col("probabilities")
    is_valid = is_valid_class(col("label"), num_classes) & is_distribution(
        probabilities, num_classes
    )
    return scored_df.filter(is_valid).withColumn("prediction", top_class(probabilities))


def decode_predictions(scored_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``prediction``, ``confidence`` and ``class_name``; all are null where the probabilities are invalid."""
    probabilities = col("probabilities")
    prediction = col("prediction")
    predicted_class = when(
        is_distribution(probabilities, len(classes)), top_class(probabilities)
    )
    return scored_df.withColumn("prediction", predicted_class).withColumns(
        {
            "confidence": get(probabilities, prediction),
            "class_name": class_name(prediction, classes),
        }
    )


def flag_errors(df: DataFrame, num_classes: int) -> DataFrame:
    """Flag misclassified rows in ``is_error``; null if the prediction is missing or the label is invalid."""
    label = col("label")
    return df.withColumn(
        "is_error", when(is_valid_class(label, num_classes), col("prediction") != label)
    )


def accuracy_and_loss(
    scored_df: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the evaluated image count (``pictures``), ``accuracy`` and mean cross-entropy ``loss``."""
    label = col("label")
    return (
        get_valid_predictions(scored_df, num_classes)
        .groupBy(*by)
        .agg(
            count("*").alias("pictures"),
            avg((col("prediction") == label).cast("double")).alias("accuracy"),
            avg(log_loss(get("probabilities", label))).alias("loss"),
        )
    )


def final_confusion_matrix(
    scored_df: DataFrame, num_classes: int, by: Sequence[str]
) -> DataFrame:
    """Return each group's non-zero confusion matrix cells at its last ``epoch``, with their ``share`` of the label.

    The epoch filter runs after aggregation, when each group has only one row per epoch and cell.
    """
    counts_df = (
        get_valid_predictions(scored_df, num_classes)
        .groupBy(*by, "label", "prediction", "epoch")
        .agg(count("*").alias("pictures"))
    )
    label_total = F.sum("pictures").over(Window.partitionBy(*by, "label"))
    return _filter_last_epoch(counts_df, by).withColumn(
        "share", col("pictures") / label_total
    )


def sample_final_predictions(
    scored_df: DataFrame,
    classes: Sequence[str],
    by: Sequence[str],
    key: str,
    size: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample each group's predictions at its last ``epoch``, adding class names and error flags.

    Duplicate rows for an image are resolved by lowest prediction, then lowest label.
    """
    sort_key = struct(
        (-col("epoch").cast("bigint")).alias("age"), "prediction", "label", "epoch"
    )
    latest_df = (
        get_valid_predictions(scored_df, len(classes))
        .groupBy(*by, key)
        .agg(F.min(sort_key).alias("row"))
        .select(*by, key, "row.*")
    )
    # Rank images from the last epoch first, so earlier epochs can be filtered out after the limit without a join.
    order = [col("age"), seeded_digest(col(key), seed), col(key)]
    sample_df = _filter_last_epoch(
        top_per_group(latest_df, by, order, size, "sample_rank"), by
    ).drop("age")
    return flag_errors(
        sample_df.withColumn("class_name", class_name(col("prediction"), classes)),
        len(classes),
    )


def _filter_last_epoch(reduced_df: DataFrame, by: Sequence[str]) -> DataFrame:
    last_epoch = F.max("epoch").over(Window.partitionBy(*by))
    return (
        reduced_df.withColumn("_last", last_epoch)
        .filter(col("epoch") == col("_last"))
        .drop("_last")
    )
