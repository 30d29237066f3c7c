"""CLI commands. Each parameter after ``spark`` becomes a command-line option; see ``python -m classmill --help``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classmill.models.recipes import DIGITS, EPOCHS, PICTURE_RECIPES, Recipe
from classmill.models.selection import score_table as score_rows
from classmill.models.storage import load_model
from classmill.plans import (
    comparison,
    entities,
    handoff,
    income,
    picture_serving,
    picture_sets,
    picture_training,
    serving,
)
from classmill.plans.release import release_from_csv
from classmill.runtime import create_local_dataframe
from classmill.schemas import TABLE_SCHEMAS
from classmill.sources.datasets import read_dataset, write_dataset
from classmill.sources.idx import read_idx_files
from classmill.streaming import ingest, monitoring, scoring
from classmill.streaming.runner import StreamConfig
from classmill.tracking import registry as models
from classmill.tracking.history import RunHistory
from classmill.tracking.workspace import Workspace


def explore(spark: SparkSession, source: str, workspace: str) -> DataFrame:
    """Compare nine income classifiers on a directory of census CSV files."""
    return income.run_exploration(Workspace(spark, workspace), source)


def sweep(
    spark: SparkSession, source: str, workspace: str, experiment: str
) -> DataFrame:
    """Fit, log and save eight income classifiers under one parent run."""
    return income.run_tracked_sweep(Workspace(spark, workspace), source, experiment)


def release(spark: SparkSession, source: str, workspace: str, model: str) -> DataFrame:
    """Train, evaluate, save and register the income classifier."""
    return income.train_and_release(Workspace(spark, workspace), source, model)


def release_csv(
    spark: SparkSession,
    source: str,
    workspace: str,
    model: str,
    label: str,
    positive: str,
    key: str = "",
) -> DataFrame:
    """Train, evaluate, save and register a classifier for any labelled CSV dataset."""
    return release_from_csv(
        Workspace(spark, workspace), source, model, label, positive, key or None
    )


def register(
    spark: SparkSession,
    source: str,
    registry: str,
    model: str,
    tags: str = "{}",
    description: str = "",
) -> DataFrame:
    """Register a saved model as the next version under the given name, with tags and a description."""
    parsed_tags = {name: str(value) for name, value in json.loads(tags).items()}
    registered = models.register_model(
        spark,
        registry,
        model,
        None,
        load_model(spark, source),
        parsed_tags,
        description or None,
    )
    return registered.own_rows(list_models(spark, registry))


def list_models(
    spark: SparkSession, registry: str, log: str = "", model: str = ""
) -> DataFrame:
    """List all registered models, or look one up, with tags, description and run metrics."""
    run_log_df = (
        read_dataset(spark, log, schema=TABLE_SCHEMAS["run_log"])
        if log
        else create_local_dataframe(spark, [], TABLE_SCHEMAS["run_log"])
    )
    models_df = models.list_models(
        models.read_registry(spark, registry), run_log_df
    ).orderBy(*models.MODEL_COLUMNS)
    return (
        _load_registered_model(spark, registry, model).own_rows(models_df)
        if model
        else models_df
    )


def release_and_serve(
    spark: SparkSession, source: str, requests: str, workspace: str, model: str
) -> DataFrame:
    """Release the income classifier and use it to score a table of requests."""
    return income.release_and_serve(
        Workspace(spark, workspace), source, read_dataset(spark, requests), model
    )


def score_table(
    spark: SparkSession, source: str, output: str, registry: str, model: str
) -> DataFrame:
    """Score a table of records with a registered regression or tree model."""
    return write_dataset(
        score_rows(
            _load_registered_model(spark, registry, model).model,
            read_dataset(spark, source),
        ),
        output,
    )


def score_requests(
    spark: SparkSession, source: str, output: str, registry: str, model: str
) -> DataFrame:
    """Score and audit a table of JSON requests."""
    requests_df = read_dataset(spark, source)
    return serving.score_requests(
        models.read_registry(spark, registry),
        requests_df,
        output,
        *_parse_model_spec(model),
    )


def score_pictures(
    spark: SparkSession, source: str, output: str, registry: str, model: str
) -> DataFrame:
    """Classify every base64-encoded image in a table of requests."""
    registry_df = models.read_registry(spark, registry)
    requests_df = read_dataset(spark, source)
    return picture_serving.score_pictures(
        registry_df, requests_df, output, *_parse_model_spec(model)
    )


def hand_off_metrics(
    spark: SparkSession, source: str, output: str, history: str, experiment: str
) -> DataFrame:
    """Export a metrics file from holdout predictions and import its runs into the run history table."""
    handoff.export_metrics(read_dataset(spark, source), output)
    return handoff.import_metrics(spark, output, history, experiment)


def merge_history(spark: SparkSession, source: str, history: str) -> DataFrame:
    """Merge a batch of run log entries into the run history table."""
    run_history = RunHistory(spark, history)
    run_history.merge(read_dataset(spark, source))
    return run_history.read()


def unzip(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Extract all ZIP archives under a directory."""
    return picture_sets.unzip_archives(spark, source, output)


def publish_digits(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish directories of gzipped IDX digit files as one labelled, scaled table."""
    return picture_sets.publish_digits(spark, source, output)


def train_folders(
    spark: SparkSession,
    source: str,
    workspace: str,
    model: str,
    network: str = "compact",
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train an image classifier on directories of named PNG files."""
    return picture_training.train_on_folders(
        Workspace(spark, workspace), source, model, _get_recipe(network, epochs)
    )


def train_tensors(
    spark: SparkSession,
    source: str,
    workspace: str,
    model: str,
    network: str = "compact",
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train an image classifier on a pre-split table of decoded images."""
    tensors_df = read_dataset(spark, source)
    return picture_training.train_on_tensors(
        Workspace(spark, workspace), tensors_df, model, _get_recipe(network, epochs)
    )


def train_digits(
    spark: SparkSession, source: str, workspace: str, model: str, epochs: int = EPOCHS
) -> DataFrame:
    """Train a digit classifier on directories of gzipped IDX image and label files."""
    idx_files = read_idx_files(spark, source)
    return picture_training.train_on_digits(
        Workspace(spark, workspace), idx_files, model, DIGITS.for_epochs(epochs)
    )


def release_and_serve_pictures(
    spark: SparkSession,
    source: str,
    requests: str,
    workspace: str,
    model: str,
    network: str = "compact",
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train and register the next version of an image classifier, then use it to score a table of requests."""
    input_dfs = read_dataset(spark, source), read_dataset(spark, requests)
    return picture_training.release_and_serve(
        Workspace(spark, workspace), *input_dfs, model, _get_recipe(network, epochs)
    )


def compare_networks(
    spark: SparkSession, source: str, registry: str, workspace: str, model: str
) -> DataFrame:
    """Evaluate all registered networks on a table's test images and release the best under the given name."""
    registry_df = models.read_registry(spark, registry)
    tensors_df = read_dataset(spark, source)
    return comparison.compare_networks(
        Workspace(spark, workspace), registry_df, tensors_df, model
    )


def apply_calls(spark: SparkSession, source: str, table: str, output: str) -> DataFrame:
    """Apply a log of insert and get operations to a keyed table."""
    return entities.apply_calls(read_dataset(spark, source), table, output)


def get_entity(spark: SparkSession, table: str, partition: str, row: str) -> DataFrame:
    """Look up one entity in a keyed table by partition key and row key."""
    key_df = create_local_dataframe(
        spark,
        [{"partition_key": partition, "row_key": row}],
        "partition_key string, row_key string",
    )
    return entities.get_entities(table, key_df)


def get_entities(
    spark: SparkSession, source: str, table: str, output: str
) -> DataFrame:
    """Look up entities in a keyed table using the keys in the source table."""
    return write_dataset(
        entities.get_entities(table, read_dataset(spark, source)), output
    )


def find_entities(
    spark: SparkSession, table: str, field: str, value: str, output: str = ""
) -> DataFrame:
    """Find entities in a keyed table by property value."""
    matches_df = entities.find_entities(spark, table, field, value)
    return write_dataset(matches_df, output) if output else matches_df


def watch_requests(
    spark: SparkSession,
    source: str,
    output: str,
    registry: str,
    model: str,
    interval: str = "",
) -> StreamingQuery:
    """Score and audit a stream of JSON requests."""
    return scoring.start_request_scorer(
        *_load_stream_model(
            StreamConfig(spark, source, output, interval), registry, model
        )
    )


def watch_pictures(
    spark: SparkSession,
    source: str,
    output: str,
    registry: str,
    model: str,
    interval: str = "",
) -> StreamingQuery:
    """Score a stream of image requests."""
    return scoring.start_picture_scorer(
        *_load_stream_model(
            StreamConfig(spark, source, output, interval), registry, model
        )
    )


def watch_audit_counts(
    spark: SparkSession,
    source: str,
    output: str,
    registry: str,
    model: str,
    interval: str = "",
) -> StreamingQuery:
    """Maintain daily counts of incoming requests and their outcomes."""
    return monitoring.start_audit_counts(
        *_load_stream_model(
            StreamConfig(spark, source, output, interval), registry, model
        )
    )


def watch_evaluation(
    spark: SparkSession, source: str, output: str, interval: str = ""
) -> StreamingQuery:
    """Update each run's metrics from a stream of predictions."""
    return monitoring.start_evaluation(StreamConfig(spark, source, output, interval))


def watch_census(
    spark: SparkSession, source: str, output: str, interval: str = ""
) -> StreamingQuery:
    """Ingest census CSV files as they arrive."""
    return ingest.start_census_ingest(StreamConfig(spark, source, output, interval))


def watch_inserts(
    spark: SparkSession, source: str, table: str, interval: str = ""
) -> StreamingQuery:
    """Merge a stream of inserts into a keyed table."""
    return ingest.start_entity_inserts(StreamConfig(spark, source, table, interval))


def _parse_model_spec(model: str) -> tuple[str, int | None]:
    name, _, version = model.partition(":")
    return name, int(version) if version else None


def _load_registered_model(
    spark: SparkSession, registry: str, model: str
) -> models.RegisteredModel:
    return models.load_registered(
        models.read_registry(spark, registry), *_parse_model_spec(model)
    )


def _load_stream_model(
    config: StreamConfig, registry: str, model: str
) -> tuple[StreamConfig, models.RegisteredModel]:
    return config, scoring.resolve_model(
        config, models.read_registry(config.spark, registry), *_parse_model_spec(model)
    )


def _get_recipe(network: str, epochs: int) -> Recipe:
    if network not in PICTURE_RECIPES:
        raise ValueError(
            f"Unknown network {network!r}; use one of {sorted(PICTURE_RECIPES)}"
        )
    return PICTURE_RECIPES[network].for_epochs(epochs)
