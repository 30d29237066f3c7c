"""Queries that profile the census table, split it into train and test sets, and encode its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import categories, features, ordering, splits, tables
from classmill.operators.features import CENSUS_FEATURES, FeatureRoles
from classmill.plans.income import label_and_split
from classmill.schemas import CENSUS_SCHEMA, INCOME_CLASSES
from classmill.sources.datasets import read_dataset, read_table

_SPLIT_SQL = "CASE WHEN ('0x' || md5('122423:' || record_id)[1:8])::BIGINT % 10000 < 7000 THEN 'train' ELSE 'test' END AS split"

LABELLED_RECORDS_SQL = f"""
SELECT *, (income = '>50K')::INT AS label, {_SPLIT_SQL}
FROM census_records
WHERE income IN ('<=50K', '>50K') AND {" AND ".join(f"{name} IS NOT NULL" for name in CENSUS_FEATURES.columns)}
"""


def _category_index_sql(
    relation: str, columns: tuple[str, ...] = CENSUS_FEATURES.text
) -> str:
    return f"""
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
           count(*) AS row_count
    FROM (UNPIVOT {relation} ON {", ".join(columns)} INTO NAME column_name VALUE category)
    GROUP BY column_name, category"""


def _feature_vectors_sql(
    roles: FeatureRoles, fit_relation: str, passthrough_column: str
) -> str:
    return f"""
    WITH used AS ({LABELLED_RECORDS_SQL}),
    ranks AS ({_category_index_sql(fit_relation)}),
    widths AS (
        SELECT column_name, count(*) - 1 AS width FROM ranks GROUP BY ALL
        UNION ALL SELECT unnest({list(roles.numbers)}), 1),
    blocks AS (
        SELECT *, sum(width) OVER (ORDER BY list_position({list(roles.columns)}, column_name)) - width AS start,
               sum(width) OVER () AS size
        FROM widths),
    cells AS (
        SELECT record_id, {passthrough_column}, label, column_name, category_index AS place, 1 AS entry
        FROM (UNPIVOT used ON {", ".join(roles.text)} INTO NAME column_name VALUE category)
        JOIN ranks USING (column_name, category)
        UNION ALL
        SELECT record_id, {passthrough_column}, label, column_name, 0, entry
        FROM (UNPIVOT used ON {", ".join(roles.numbers)} INTO NAME column_name VALUE entry))
    SELECT record_id, {passthrough_column}, label, size::INT AS size,
           coalesce(list((start + place)::INT ORDER BY start) FILTER (place < width AND entry <> 0), []) AS positions,
           coalesce(list(entry::DOUBLE ORDER BY start) FILTER (place < width AND entry <> 0), []) AS entries
    FROM cells JOIN blocks USING (column_name)
    GROUP BY record_id, {passthrough_column}, label, size
    HAVING count(*) = {len(roles.columns)}"""


def _read_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records")


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's size and schema, with counts of the nulls that would break training."""
    return tables.describe_table(
        read_dataset(spark, f"{data_dir}/census_records.parquet")
    )


DESCRIBE_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
               count(*) AS row_count, {len(CENSUS_SCHEMA)} AS column_count, count(*) - count({field.name}) AS null_count
        FROM census_records"""
    for position, field in enumerate(CENSUS_SCHEMA)
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 records ordered by ``record_id``."""
    return ordering.preview(
        _read_census_records(spark, data_dir), order_by=["record_id"]
    )


PREVIEW_ROWS_SQL = "SELECT * FROM census_records ORDER BY record_id LIMIT 5000"


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to train or test (70/30) based only on a hash of ``record_id``."""
    return splits.split_by_key(
        _read_census_records(spark, data_dir).select("record_id"), "record_id"
    )


SPLIT_BY_KEY_SQL = f"SELECT record_id, {_SPLIT_SQL} FROM census_records"


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random 70/30 split in which every record appears exactly once."""
    return splits.split_random(
        _read_census_records(spark, data_dir).select("record_id", "income"), "record_id"
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return categories.index_categories(
        _read_census_records(spark, data_dir), CENSUS_FEATURES.text
    )


INDEX_CATEGORIES_SQL = _category_index_sql("census_records")


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode income as a class index: the majority class is 0, and nonstandard spellings appear as 2 and above."""
    return categories.index_label(
        _read_census_records(spark, data_dir).select("record_id", "income"), "income"
    )


INDEX_LABEL_SQL = f"""
SELECT record_id, income, category_index AS label
FROM census_records LEFT JOIN ({_category_index_sql("census_records", ("income",))}) ON income = category
"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each record's categorical features, dropping the least frequent category of each."""
    return categories.one_hot_categories(
        _read_census_records(spark, data_dir), CENSUS_FEATURES.text, keep=["record_id"]
    )


ONE_HOT_CATEGORIES_SQL = f"""
WITH ranks AS (SELECT *, max(category_index) OVER (PARTITION BY column_name) AS size FROM ({INDEX_CATEGORIES_SQL}))
SELECT record_id, column_name, size, nullif(category_index, size) AS hot_position
FROM (UNPIVOT census_records ON {", ".join(CENSUS_FEATURES.text)} INTO NAME column_name VALUE category)
JOIN ranks USING (column_name, category)
"""


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete record's label and feature vector, with one-hot features before numeric ones."""
    labelled = tables.prepare_labelled_rows(
        _read_census_records(spark, data_dir), "income", INCOME_CLASSES
    )
    return features.fit_features(
        labelled,
        CENSUS_FEATURES.text,
        CENSUS_FEATURES.numbers,
        keep=["record_id", "income"],
    )


FIT_FEATURES_SQL = _feature_vectors_sql(
    FeatureRoles.listed(CENSUS_FEATURES.text, CENSUS_FEATURES.numbers), "used", "income"
)


def fit_auto_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors in table column order, using encoders fitted on the train split only."""
    labelled = label_and_split(_read_census_records(spark, data_dir)).drop("income")
    return features.fit_auto_features(
        splits.train_rows(labelled), labelled, keep=["record_id", "split"]
    )


FIT_AUTO_FEATURES_SQL = _feature_vectors_sql(
    CENSUS_FEATURES, "(FROM used WHERE split = 'train')", "split"
)
