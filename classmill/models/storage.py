"""Model persistence. Each model is stored as one Parquet row containing its weights and input schema or shape.

If a logistic regression's categories do not fit in memory, its row references a separate table of rare terms.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.models.logistic import TERM_SCHEMA, LogisticModel, RareTerms
from classmill.models.network import Network
from classmill.models.tree import TreeModel
from classmill.operators.features import FeatureRoles
from classmill.runtime import materialize, create_local_dataframe
from classmill.sources.folders import has_data

Model = LogisticModel | TreeModel | Network

MODEL_SCHEMA = (
    "kind string, intercept double, "
    "terms array<struct<feature: string, category: string, weight: double>>, "
    "nodes array<struct<node: int, feature: string, category: string, threshold: double, "
    "negatives: bigint, positives: bigint>>, "
    "layers array<struct<kind: string, activation: string, shape: array<int>, "
    "weights: array<float>, bias: array<float>>>, "
    "input_schema string, input_shape array<int>, rare_features array<string>, rare_terms_uri string"
)

_RARE_TERMS_PATH = "_rare_terms/table"
_TABULAR_KINDS = {
    model_type.kind: model_type for model_type in (LogisticModel, TreeModel)
}


class ModelNotFoundError(LookupError):
    """Raised when a lookup expects exactly one model but finds none or several."""


def model_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Serialise a model to a single-row DataFrame with ``MODEL_SCHEMA``."""
    record = {
        "kind": model.kind,
        "intercept": 0.0,
        "terms": [],
        "nodes": [],
        "layers": [],
    } | model.to_record()
    if not isinstance(model, Network):
        record["input_schema"] = model.roles.schema.json()
    return create_local_dataframe(spark, [record], MODEL_SCHEMA)


def get_rare_terms(model: Model) -> DataFrame | None:
    """Return the rare terms table that must be stored alongside the model's row, if any."""
    return model.rare.table if isinstance(model, LogisticModel) and model.rare else None


def model_from_record(
    spark: SparkSession,
    record: Mapping[str, Any],
    default_roles: FeatureRoles | None = None,
) -> Model:
    """Deserialise a model from a record, falling back to ``default_roles`` if it was saved without an input schema."""
    if record["kind"] == Network.kind:
        return Network.from_record(record)
    saved_schema = record.get("input_schema")
    roles = (
        FeatureRoles.from_schema(StructType.fromJson(json.loads(saved_schema)))
        if saved_schema
        else default_roles
    )
    if record["kind"] not in _TABULAR_KINDS or roles is None:
        raise ValueError(
            f"Cannot restore a model of kind {record['kind']!r} with input schema {saved_schema!r}"
        )
    model = _TABULAR_KINDS[record["kind"]].from_record(record, roles)
    if not record.get("rare_features"):
        return model
    rare_terms = spark.read.schema(TERM_SCHEMA).parquet(record["rare_terms_uri"])
    return replace(model, rare=RareTerms(tuple(record["rare_features"]), rare_terms))


def save_model(spark: SparkSession, model: Model, uri: str) -> None:
    """Write a model to a directory, overwriting any existing contents."""
    if (rare_terms := get_rare_terms(model)) is not None:
        # Materialise first, as the rare terms may be read from the directory being overwritten.
        rare_terms = materialize(rare_terms)
    model_to_dataframe(spark, model).write.mode("overwrite").parquet(uri)
    if rare_terms is not None:
        rare_terms.write.parquet(f"{uri}/{_RARE_TERMS_PATH}")


def load_model(spark: SparkSession, uri: str) -> Model:
    """Load a saved model using only the contents of its directory."""
    records = []
    if has_data(spark, uri):
        records = (
            spark.read.schema(MODEL_SCHEMA)
            .parquet(uri)
            .filter("kind IS NOT NULL")
            .limit(2)
            .toArrow()
            .to_pylist()
        )
    if len(records) != 1:
        raise ModelNotFoundError(f"No saved model at {uri}")
    return model_from_record(
        spark, records[0] | {"rare_terms_uri": f"{uri}/{_RARE_TERMS_PATH}"}
    )
