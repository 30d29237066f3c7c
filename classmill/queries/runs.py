"""Queries for training run metrics, model registration and serving lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, map_from_arrays, when

from classmill.models.network import Network
from classmill.runtime import new_scratch_uri
from classmill.sources.datasets import read_table
from classmill.tracking.registry import (
    MODEL_COLUMNS,
    list_models,
    read_registry,
    register_models,
)
from classmill.tracking.runs import select_best_runs, trace_lineage

# Tag values as (network, tabular) pairs. The spelling must match what the registry search tools expect.
_TAGS = {"area": ("spark", "spar"), "type": ("deeplearning", "regression")}

_LATEST_AUC_SQL = """
SELECT run_id, parent_run_id, experiment, run_name, if(isnan(metric_value), NULL, metric_value) AS au_roc
FROM run_log WHERE metric = 'au_roc'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1"""


def select_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run with the highest ROC AUC in each logged sweep as its release candidate."""
    return select_best_runs(read_table(spark, data_dir, "run_log"))


SELECT_BEST_RUN_SQL = f"""
SELECT parent_run_id, experiment, run_id, run_name, au_roc, count(*) OVER (PARTITION BY parent_run_id) AS candidates
FROM ({_LATEST_AUC_SQL}) WHERE parent_run_id IS NOT NULL AND au_roc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY au_roc DESC, run_name, run_id) = 1
"""


def audit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace daily scoring traffic to the model version, its training run and that run's holdout score."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("score_requests", "model_registry", "run_log")
    )
    return trace_lineage(*tables, model_name="income")


AUDIT_LINEAGE_SQL = f"""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS audit_date, model_version,
       count(DISTINCT request_id) AS requests, count(DISTINCT caller_id) AS callers, run_id, registered_at, au_roc
FROM score_requests
LEFT JOIN (FROM model_registry WHERE model_name = 'income') USING (model_version)
LEFT JOIN ({_LATEST_AUC_SQL}) USING (run_id)
GROUP BY ALL
"""


def model_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all saved models in a new registry with tags and descriptions, then list them with run metrics."""
    is_network = col("kind") == Network.kind
    registry_uri = new_scratch_uri(spark, "registry")
    tags = {
        name: when(is_network, network).otherwise(tabular)
        for name, (network, tabular) in _TAGS.items()
    }
    tags["run_id"] = col("run_id").cast("string")
    metadata_columns = {
        "tags": map_from_arrays(lit(list(tags)), array(*tags.values())),
        "description": concat_ws(" ", "kind", lit("model"), "model_id"),
    }
    saved_models_df = read_table(spark, data_dir, "model_registry").withColumns(
        metadata_columns
    )
    register_models(saved_models_df, registry_uri, order=["registered_at", "model_id"])
    registered_df = list_models(
        read_registry(spark, registry_uri), read_table(spark, data_dir, "run_log")
    )
    tag_columns = [col("tags")[name].alias(f"tag_{name}") for name in tags]
    return registered_df.select(
        *MODEL_COLUMNS, "description", *tag_columns, "is_latest", "au_roc", "accuracy"
    )


MODEL_REGISTRATION_JOB_SQL = """
WITH scores AS (
    SELECT run_id,
           first(value ORDER BY logged_at DESC, entry_id DESC) FILTER (metric = 'au_roc') AS au_roc,
           first(value ORDER BY logged_at DESC, entry_id DESC) FILTER (metric = 'accuracy') AS accuracy
    FROM (SELECT *, if(isnan(metric_value), NULL, metric_value) AS value FROM run_log) GROUP BY run_id)
SELECT model_name, (row_number() OVER versions)::INT AS model_version, kind || ' model ' || model_id AS description,
       if(kind = 'network', 'spark', 'spar') AS tag_area,
       if(kind = 'network', 'deeplearning', 'regression') AS tag_type,
       run_id::VARCHAR AS tag_run_id, lead(model_id) OVER versions IS NULL AS is_latest, au_roc, accuracy
FROM model_registry LEFT JOIN scores USING (run_id)
WINDOW versions AS (PARTITION BY model_name ORDER BY registered_at, model_id)
"""
