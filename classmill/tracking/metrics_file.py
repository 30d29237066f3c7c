"""Read and write the JSON metrics file passed from the training stage to the release stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Maps each metric column to its JSON key and data type.
_METRIC_FIELDS = {
    "au_roc": ("Area_Under_ROC", "double"),
    "au_prc": ("Area_Under_PR", "double"),
    "tp": ("True_Positives", "bigint"),
    "fp": ("False_Positives", "bigint"),
    "tn": ("True_Negatives", "bigint"),
    "fn": ("False_Negatives", "bigint"),
}

METRICS_SCHEMA = "run_id bigint, " + ", ".join(
    f"{name} {data_type}" for name, (_, data_type) in _METRIC_FIELDS.items()
)


def write_metrics(metrics: DataFrame, uri: str) -> None:
    """Overwrite ``uri`` with one JSON line per ``run_id``. An undefined AUC is written as null."""
    records = metrics.select("run_id", *_METRIC_FIELDS).withColumnsRenamed(
        {name: key for name, (key, _) in _METRIC_FIELDS.items()}
    )
    records.write.mode("overwrite").json(uri, ignoreNullFields=False)


def read_metrics(spark: SparkSession, uri: str) -> DataFrame:
    """Read the metrics file into a DataFrame with ``METRICS_SCHEMA``. A malformed record fails the job."""
    schema = "run_id bigint, " + ", ".join(
        f"{key} {data_type}" for key, data_type in _METRIC_FIELDS.values()
    )
    return spark.read.json(uri, schema, mode="FAILFAST").toDF("run_id", *_METRIC_FIELDS)
