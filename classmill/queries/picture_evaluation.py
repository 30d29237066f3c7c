"""Queries that evaluate previous image classification runs from their stored per-epoch class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import multiclass
from classmill.operators.splits import holdout_rows
from classmill.schemas import PICTURE_CLASSES
from classmill.sources.datasets import read_table

_CLASS_COUNT = len(PICTURE_CLASSES)

_DECODED_SQL = f"""
SELECT *, {list(PICTURE_CLASSES)}[prediction + 1] AS class_name
FROM (SELECT *, CASE WHEN len(probabilities) = 10 AND len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) = 10
                     THEN list_position(probabilities, list_max(probabilities)) - 1 END AS prediction
      FROM picture_scores)"""

_VALID_PREDICTIONS_SQL = (
    f"FROM ({_DECODED_SQL}) WHERE label BETWEEN 0 AND 9 AND prediction IS NOT NULL"
)

_FINAL_EPOCH_TEST_SQL = f"SELECT * {_VALID_PREDICTIONS_SQL} AND split = 'test' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)"


def _read_picture_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "picture_scores")


def accuracy_and_loss_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves: accuracy and cross-entropy loss per run, epoch and split."""
    return multiclass.accuracy_and_loss(
        _read_picture_scores(spark, data_dir),
        _CLASS_COUNT,
        ["run_id", "epoch", "split"],
    )


ACCURACY_AND_LOSS_BY_EPOCH_SQL = f"""
SELECT run_id, epoch, split, count(*) AS pictures, avg((prediction = label)::INT) AS accuracy,
       avg(-ln(greatest(probabilities[label + 1]::DOUBLE, 1e-7))) AS loss
{_VALID_PREDICTIONS_SQL} GROUP BY run_id, epoch, split
"""


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored prediction into a class name and confidence, flagging misclassifications."""
    decoded = multiclass.decode_predictions(
        _read_picture_scores(spark, data_dir), PICTURE_CLASSES
    )
    return multiclass.flag_errors(decoded, _CLASS_COUNT).drop("split", "probabilities")


DECODE_PREDICTIONS_SQL = f"""
SELECT run_id, epoch, picture_id, label, prediction, probabilities[prediction + 1] AS confidence, class_name,
       CASE WHEN label BETWEEN 0 AND 9 THEN prediction <> label END AS is_error
FROM ({_DECODED_SQL})
"""


def class_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's final-epoch confusion matrix on the test split."""
    return multiclass.final_confusion_matrix(
        holdout_rows(_read_picture_scores(spark, data_dir)), _CLASS_COUNT, ["run_id"]
    )


CLASS_CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label, prediction, epoch, count(*) AS pictures,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share
FROM ({_FINAL_EPOCH_TEST_SQL}) GROUP BY run_id, label, prediction, epoch
"""


def sample_predictions_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 final-epoch test predictions per run for manual review, flagging misclassifications."""
    scores = holdout_rows(_read_picture_scores(spark, data_dir))
    sampled = multiclass.sample_final_predictions(
        scores, PICTURE_CLASSES, ["run_id"], "picture_id"
    )
    return sampled.select(
        "run_id", "picture_id", "sample_rank", "class_name", "is_error"
    )


SAMPLE_PREDICTIONS_FOR_REVIEW_SQL = f"""
SELECT run_id, picture_id,
       row_number() OVER (PARTITION BY run_id ORDER BY md5('122423:' || picture_id), picture_id)::INT AS sample_rank,
       class_name, prediction <> label AS is_error
FROM (SELECT * FROM ({_FINAL_EPOCH_TEST_SQL})
      QUALIFY row_number() OVER (PARTITION BY run_id, picture_id ORDER BY prediction, label) = 1)
QUALIFY sample_rank <= 100
"""
