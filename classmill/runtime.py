"""Spark session setup and execution utilities shared by all jobs."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so very wide stages run better without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and checkpoint directory come from the launcher or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        not current_dir
        or posixpath.normpath(urlparse(configured_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="classmill-"))
    return sc.getCheckpointDir()


def new_scratch_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory URI on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike ``checkpoint``, this allows column pruning and filter pushdown."""
    scratch_uri = new_scratch_uri(df.sparkSession, "table")
    df.write.partitionBy(*partition_by).parquet(scratch_uri)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_uri)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to executor memory and disk within a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly, because concurrent actions would otherwise each compute it.
    """
    df.persist()
    try:
        df.write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()


def ensure_parallelism(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so that expensive per-row work uses every core.

    Larger inputs are returned unchanged. If the plan of ``df`` contains a shuffle, pass the underlying scan as
    ``source``, since counting the partitions of ``df`` would trigger the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source is None else source).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_partitions < num_cores else df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, and a sort-merge join otherwise."""
    return broadcast(df) if df.count() <= max_rows else df.hint("merge")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted weights or metrics, via Arrow so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
