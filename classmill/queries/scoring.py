"""Batch scoring of the census table with the registered income models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.models import selection
from classmill.operators.features import CENSUS_FEATURES
from classmill.operators.tables import prepare_labelled_rows
from classmill.plans.comparison import compare_tabular_models
from classmill.queries.census import LABELLED_RECORDS_SQL
from classmill.schemas import INCOME_CLASSES
from classmill.sources.datasets import read_table
from classmill.tracking.registry import load_registered

_FEATURE_VALUES_SQL = f"""
SELECT record_id, feature, category, 1::DOUBLE AS amount
FROM (UNPIVOT census_records ON {", ".join(CENSUS_FEATURES.text)} INTO NAME feature VALUE category)
UNION ALL
SELECT record_id, feature, NULL, amount::DOUBLE
FROM (UNPIVOT census_records ON {", ".join(CENSUS_FEATURES.numbers)} INTO NAME feature VALUE amount)"""

_MARGINS_SQL = f"""
SELECT model_name, model_version, record_id, intercept + sum(amount * term.weight) AS margin,
       1 / (1 + exp(-margin)) AS probability
FROM ({_FEATURE_VALUES_SQL}) AS cells
JOIN (SELECT model_name, model_version, intercept, unnest(terms) AS term FROM model_registry)
  ON term.feature = cells.feature AND term.category IS NOT DISTINCT FROM cells.category
GROUP BY model_name, model_version, intercept, record_id HAVING count(*) = 14"""

_LEAVES_SQL = f"""
WITH RECURSIVE cells AS ({_FEATURE_VALUES_SQL}),
nodes AS (SELECT model_name, model_version, unnest(nodes, recursive := true) FROM model_registry),
walk AS (
    SELECT model_name, model_version, record_id, node
    FROM nodes JOIN (SELECT record_id, 1 AS node FROM cells GROUP BY record_id HAVING count(*) = 14) USING (node)
    UNION ALL
    SELECT model_name, model_version, record_id,
           2 * node + if(nodes.category = cells.category OR amount <= threshold, 0, 1)
    FROM walk JOIN nodes USING (model_name, model_version, node) JOIN cells USING (record_id, feature))
SELECT model_name, model_version, record_id, node AS leaf, positives / (negatives + positives) AS probability
FROM walk JOIN nodes USING (model_name, model_version, node) WHERE feature IS NULL"""

_LATEST_VERSIONS_SQL = "(SELECT model_name, max(model_version) AS model_version FROM model_registry GROUP BY model_name)"


def _score_census_records(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    registered_model = load_registered(
        read_table(spark, data_dir, "model_registry"), model_name
    )
    return selection.score_table(
        registered_model.model, read_table(spark, data_dir, "census_records")
    )


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the released logistic regression's predictions for all records it can score, labelled or not."""
    return _score_census_records(spark, data_dir, "income").select(
        "record_id", "margin", "probability", "prediction"
    )


SCORE_TABLE_SQL = f"""
SELECT record_id, margin, probability, (margin > 0)::INT AS prediction
FROM ({_MARGINS_SQL}) JOIN {_LATEST_VERSIONS_SQL} USING (model_name, model_version) WHERE model_name = 'income'
"""


def score_table_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decision tree's leaf, probability and prediction for each record with no missing features."""
    return _score_census_records(spark, data_dir, "income_tree").select(
        "record_id", "leaf", "probability", "prediction"
    )


SCORE_TABLE_TREE_SQL = f"""
SELECT record_id, leaf, probability, (probability > 0.5)::INT AS prediction
FROM ({_LEAVES_SQL}) JOIN {_LATEST_VERSIONS_SQL} USING (model_name, model_version) WHERE model_name = 'income_tree'
"""


def compare_income_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered regression and tree models on the same labelled records and flag the best one."""
    labelled_df = prepare_labelled_rows(
        read_table(spark, data_dir, "census_records"), "income", INCOME_CLASSES
    )
    return compare_tabular_models(
        read_table(spark, data_dir, "model_registry"), labelled_df
    )


COMPARE_INCOME_MODELS_SQL = f"""
WITH scored AS (
    SELECT model_name, model_version, label, probability, (probability > 0.5)::INT AS prediction
    FROM (FROM ({_MARGINS_SQL}) UNION ALL BY NAME FROM ({_LEAVES_SQL})) JOIN ({LABELLED_RECORDS_SQL}) USING (record_id)
    QUALIFY count(*) OVER (PARTITION BY record_id) = (SELECT count(*) FROM model_registry WHERE kind <> 'network'))
SELECT *, row_number() OVER (ORDER BY accuracy DESC, loss, model_name, model_version DESC) = 1 AS is_best
FROM (SELECT model_name, model_version, count(label) AS records,
             count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label < prediction) AS fp,
             count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label > prediction) AS fn,
             avg((label = prediction)::INT) AS accuracy,
             avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-7))) FILTER (label NOTNULL) AS loss
      FROM model_registry LEFT JOIN scored USING (model_name, model_version) WHERE kind <> 'network' GROUP BY ALL)
"""
