"""Model registry: an append-only table with one row per model name and version.

Each row stores the model, its run id, free-text ``tags`` and a ``description``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    desc,
    lit,
    row_number,
    try_element_at,
)

from classmill.functions.batches import chunk_by_size
from classmill.functions.general import array_literal
from classmill.models.storage import (
    MODEL_SCHEMA,
    Model,
    ModelNotFoundError,
    model_to_dataframe,
    model_from_record,
    get_rare_terms,
)
from classmill.operators.features import CENSUS_FEATURES, FeatureRoles
from classmill.sources.datasets import append_dataset, read_dataset, read_if_present
from classmill.sources.folders import has_data, qualify_uri
from classmill.tracking.runs import get_latest_entries, new_id

MODEL_COLUMNS = ("model_name", "model_version")

REGISTRY_SCHEMA = (
    "model_id bigint, model_name string, model_version int, run_id bigint, registered_at timestamp, "
    f"tags map<string, string>, description string, {MODEL_SCHEMA}"
)

# Approximate size of each batch of models loaded into memory. The per-model estimate includes query plan overhead.
LOADED_BYTES = 64 * 2**20
_MODEL_BYTES_SQL = (
    "1048576 + 200L * (size(terms) + size(nodes)) "
    "+ aggregate(layers, 0L, (sum, layer) -> sum + 4L * size(layer.weights))"
)


@dataclass(frozen=True)
class RegisteredModel:
    """A model with its registered name and version."""

    name: str
    version: int
    run_id: int | None
    model: Model

    def require(self, *kinds: str) -> None:
        """Raise ``TypeError`` unless the model's kind is one of ``kinds``."""
        if self.model.kind not in kinds:
            raise TypeError(
                f"Model {self.name!r} is of kind {self.model.kind!r}; this job needs {' or '.join(kinds)}"
            )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this model's ``model_name``, ``model_version`` and ``run_id`` as lineage columns."""
        run_id = lit(self.run_id).cast("bigint")
        return df.withColumns(
            {
                "model_name": lit(self.name),
                "model_version": lit(self.version),
                "run_id": run_id,
            }
        )

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows matching this model's name and version."""
        return df.filter(
            (col("model_name") == self.name) & (col("model_version") == self.version)
        )


def read_registry(spark: SparkSession, uri: str) -> DataFrame:
    """Read the registry table. Columns missing from older rows are null."""
    return read_dataset(spark, uri, schema=REGISTRY_SCHEMA)


def load_models_in_batches(
    registry: DataFrame, default_roles: FeatureRoles = CENSUS_FEATURES
) -> Iterator[list[RegisteredModel]]:
    """Lazily load models in batches of about ``LOADED_BYTES``, ordered by name and version.

    Tabular models registered without an input schema fall back to ``default_roles``.
    """
    sizes = sorted(
        registry.selectExpr(*MODEL_COLUMNS, f"{_MODEL_BYTES_SQL} AS bytes").collect()
    )
    key = concat_ws(":", *MODEL_COLUMNS)
    for batch in chunk_by_size(sizes, lambda row: row.bytes, LOADED_BYTES):
        yield _load_models(
            registry.filter(
                key.isin([f"{name}:{version}" for name, version, _ in batch])
            ),
            default_roles,
        )


def load_registered(
    registry: DataFrame, name: str, version: int | None = None
) -> RegisteredModel:
    """Load a model version, defaulting to the latest. Raise if that version is missing or duplicated."""
    candidates = registry.filter(col("model_name") == name)
    if version is not None:
        candidates = candidates.filter(col("model_version") == version)
    models = _load_models(
        candidates.orderBy(desc("model_version")).limit(2), CENSUS_FEATURES
    )
    if not models or (len(models) == 2 and models[0].version == models[1].version):
        version_label = (
            "its highest version" if version is None else f"version {version}"
        )
        raise ModelNotFoundError(
            f"The registry does not hold exactly one model {name!r} of {version_label}"
        )
    return models[-1]


def register_model(
    spark: SparkSession,
    uri: str,
    name: str,
    run_id: int | None,
    model: Model,
    tags: Mapping[str, str] | None = None,
    description: str | None = None,
) -> RegisteredModel:
    """Register a copy of a model as the next version of ``name``. Concurrent writes to the same name are unsafe."""
    version, model_id = 1, new_id()
    if has_data(spark, uri):
        existing_versions = read_registry(spark, uri).filter(col("model_name") == name)
        version += existing_versions.agg(F.max("model_version")).first()[0] or 0
    terms_uri = None
    if (rare_terms := get_rare_terms(model)) is not None:
        terms_uri = unquote(qualify_uri(spark, f"{uri}/_rare_terms/{model_id}"))
        rare_terms.write.parquet(terms_uri)
    metadata = {
        "model_id": lit(model_id).cast("bigint"),
        "registered_at": current_timestamp(),
        "tags": array_literal(dict(tags or {}), "map<string, string>"),
        "description": lit(description).cast("string"),
        "rare_terms_uri": lit(terms_uri).cast("string"),
    }
    registered = RegisteredModel(name, version, run_id, model)
    append_dataset(
        registered.stamp(model_to_dataframe(spark, model)).withColumns(metadata), uri
    )
    return registered


def register_models(models: DataFrame, uri: str, order: Sequence[str]) -> None:
    """Register serialized models as the next versions of their ``model_name``, without collecting them to the driver.

    ``order`` sets the version order within each name. Missing ``REGISTRY_SCHEMA`` columns are filled with null.
    """
    existing = read_if_present(models.sparkSession, uri, REGISTRY_SCHEMA)
    max_versions = existing.groupBy("model_name").agg(
        F.max("model_version").alias("_highest")
    )
    offset = row_number().over(Window.partitionBy("model_name").orderBy(*order))
    metadata = {
        "model_version": coalesce("_highest", lit(0)) + offset,
        "registered_at": current_timestamp(),
    }
    versioned = models.join(max_versions, "model_name", "left").withColumns(metadata)
    append_dataset(
        existing.limit(0)
        .unionByName(versioned, allowMissingColumns=True)
        .select(*existing.columns),
        uri,
    )


def list_models(
    registry: DataFrame,
    run_log: DataFrame,
    metrics: Sequence[str] = ("au_roc", "accuracy"),
) -> DataFrame:
    """List model versions with their ``description``, ``tags``, ``is_latest`` flag and latest run metrics.

    Metrics come from the run in the ``run_id`` tag, falling back to the training run. Model weights are not read.
    """
    is_latest = col("model_version") == F.max("model_version").over(
        Window.partitionBy("model_name")
    )
    run_id = coalesce(
        try_element_at("tags", lit("run_id")).try_cast("bigint"), "run_id"
    ).alias("run_id")
    versions = registry.select(
        *MODEL_COLUMNS, "description", "tags", is_latest.alias("is_latest"), run_id
    )
    entries = run_log.join(registry.select(run_id), "run_id", "left_semi")
    with_metrics = versions
    for metric in metrics:
        with_metrics = with_metrics.join(
            get_latest_entries(entries, metric).select("run_id", metric),
            "run_id",
            "left",
        )
    return with_metrics.select(*versions.columns, *metrics)


def _load_models(rows: DataFrame, default_roles: FeatureRoles) -> list[RegisteredModel]:
    table = rows.toArrow()
    records = (table.slice(i, 1).to_pylist()[0] for i in range(len(table)))
    models = [
        RegisteredModel(
            *(record[name] for name in (*MODEL_COLUMNS, "run_id")),
            model_from_record(rows.sparkSession, record, default_roles),
        )
        for record in records
    ]
    return sorted(models, key=lambda entry: (entry.name, entry.version))
