"""Materialize intermediate results to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classmill.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table on shared storage so that it survives executor loss.

    Upstream shuffle files are not needed once the table is written, so Spark is configured to delete them
    immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
