"""Helpers for passing Arrow batches between Spark and NumPy code running in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Sequence]


def map_columns(
    df: DataFrame, func: Callable[[Batches], ColumnBatches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields one list or array per column of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def rebatch_by_text_size(
    batches: Batches, target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each, since intermediate arrays are many times larger."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        split_points = 1 + np.flatnonzero(np.diff(cumulative_bytes // target_bytes))
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples. Intended for code whose per-row work far outweighs the conversion cost."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 1000).columns)
            )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
