"""Batching helpers for returning rows from Python workers to Spark with bounded memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Item = TypeVar("Item")

BATCH_BYTES = 8 * 2**20
_ROW_OVERHEAD_BYTES = 256


def chunk_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int],
    target_bytes: int = BATCH_BYTES,
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as it reaches ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item) + _ROW_OVERHEAD_BYTES
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to Arrow record batches of bounded size."""
    for chunk in chunk_by_size(
        rows, lambda row: sum(len(value) for value in row if isinstance(value, bytes))
    ):
        yield pa.record_batch([list(values) for values in zip(*chunk)], schema=schema)
