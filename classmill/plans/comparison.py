"""Jobs that evaluate registered models on the same data and select the best one for release."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from classmill.models.logistic import LogisticModel
from classmill.models.network import Network, score_with_networks
from classmill.models.selection import score_with_models
from classmill.models.storage import ModelNotFoundError
from classmill.models.tree import TreeModel
from classmill.operators.metrics import compute_classification_metrics
from classmill.operators.multiclass import accuracy_and_loss
from classmill.operators.pictures import validate_tensors, filter_valid_pictures
from classmill.operators.splits import holdout_rows
from classmill.runtime import (
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    ensure_parallelism,
)
from classmill.schemas import PICTURE_CLASSES, PICTURE_SHAPE
from classmill.tracking.registry import (
    RegisteredModel,
    load_models_in_batches,
    load_registered,
)
from classmill.tracking.runs import Run
from classmill.tracking.workspace import Workspace

_MODEL_SCHEMA = "model_name string, model_version int"
_SCORES_SCHEMA = "accuracy double, loss double, is_best boolean"


def compare_tabular_models(registry: DataFrame, labelled: DataFrame) -> DataFrame:
    """Evaluate all logistic regression and tree models on the labelled records that every model can score.

    Each batch of models that fits in memory takes one scan. With multiple batches, a first pass filters the records.
    """
    tabular_registry = registry.filter(
        col("kind").isin(LogisticModel.kind, TreeModel.kind)
    )
    model_batches = list(islice(load_models_in_batches(tabular_registry), 2))
    if len(model_batches) > 1:
        for entries in load_models_in_batches(tabular_registry):
            scored = score_with_models(
                [entry.model for entry in entries], labelled, labelled.columns
            )
            labelled = checkpoint(
                scored.filter(col("model") == 0).select(*labelled.columns)
            )
        model_batches = load_models_in_batches(tabular_registry)
    rows = []
    for entries in model_batches:
        scored = score_with_models(
            [entry.model for entry in entries], labelled, ["label"]
        )
        rows += _build_model_rows(
            entries, compute_classification_metrics(scored, ["model"])
        )
    counts_schema = "records bigint, tp bigint, fp bigint, tn bigint, fn bigint"
    return create_local_dataframe(
        labelled.sparkSession,
        _flag_best_model(rows),
        f"{_MODEL_SCHEMA}, {counts_schema}, {_SCORES_SCHEMA}",
    )


def compare_networks(
    workspace: Workspace, registry: DataFrame, tensors: DataFrame, release_name: str
) -> DataFrame:
    """Evaluate all image networks on the test split, log the metrics under one run, and register the best model.

    The best model becomes the next version of ``release_name`` and is recorded in the run's ``best_model`` report.
    """
    spark, run, rows = workspace.spark, Run(release_name, "comparison"), []
    test_images = ensure_parallelism(
        holdout_rows(filter_valid_pictures(validate_tensors(tensors))).select(
            "label", "pixels"
        )
    )
    for networks in load_models_in_batches(
        registry.filter(col("kind") == Network.kind)
    ):
        if entries := [
            entry for entry in networks if entry.model.input_shape == PICTURE_SHAPE
        ]:
            scored = score_with_networks(
                test_images,
                [entry.model for entry in entries],
                PICTURE_SHAPE,
                ["label"],
            )
            rows += _build_model_rows(
                entries, accuracy_and_loss(scored, len(PICTURE_CLASSES), ["model"])
            )
    rows = _flag_best_model(rows)

    best_row = next(row for row in rows if row["is_best"])
    metric_lists = {
        name: [row[name] for row in rows]
        for name in ("model_name", "model_version", "accuracy", "loss")
    }
    report = create_local_dataframe(
        spark, [best_row | {"run_id": run.run_id}], f"{_MODEL_SCHEMA}, run_id bigint"
    )
    best_entry, *_ = run_concurrently(
        spark,
        partial(
            load_registered, registry, best_row["model_name"], best_row["model_version"]
        ),
        partial(workspace.log, {run: metric_lists}),
        partial(workspace.report, run, best_model=report),
    )
    workspace.register(
        release_name,
        run,
        best_entry.model,
        f"Best of {len(rows)}: {best_entry.name}, version {best_entry.version}",
    )
    return create_local_dataframe(
        spark, rows, f"{_MODEL_SCHEMA}, pictures bigint, {_SCORES_SCHEMA}"
    )


def _build_model_rows(
    entries: Sequence[RegisteredModel], metrics: DataFrame
) -> list[dict[str, Any]]:
    """Build one row per model, with zero counts and null metrics for models that scored no data."""
    metrics_by_model = {row.model: row.asDict() for row in metrics.collect()}
    default_metrics = {
        field.name: 0 if field.dataType == LongType() else None
        for field in metrics.schema
    }
    return [
        metrics_by_model.get(index, default_metrics)
        | {"model_name": entry.name, "model_version": entry.version}
        for index, entry in enumerate(entries)
    ]


def _flag_best_model(rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
    """Add an ``is_best`` flag that is true for exactly one row."""
    if not rows:
        raise ModelNotFoundError("The registry holds no model that can score this data")
    best_row = min(rows, key=_release_sort_key)
    return [row | {"is_best": row is best_row} for row in rows]


def _release_sort_key(row: dict[str, Any]) -> tuple:
    """Order by accuracy descending, then loss ascending, name ascending and version descending."""
    return (
        -(row["accuracy"] or 0),
        row["loss"] or 0,
        row["model_name"],
        -row["model_version"],
    )
