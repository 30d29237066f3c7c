"""Exact deduplication by deterministic block ranking, which compares bytes and so is immune to hash collisions."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    dense_rank,
    expr,
    lag,
    regexp_replace,
    shiftright,
    when,
    xxhash64,
)

from classmill.llm.documents import DOC_KEY_FIELD, to_keyed_texts
from classmill.llm.storage import stored
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    ranges,
    iter_rows,
    rebatch_by_text_size,
)
from classmill.operators.joins import skew_join

_BLOCK_SCHEMA = f"{DOC_KEY_FIELD}, position int, blocks int"
_MAX_LEVELS = 32


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per document: ``doc``, ``doc_id``, ``identity``, ``keep_id`` (the group's smallest id),
    ``group_size`` and ``kept``, which is true for the first document in each group. Null and empty texts form one
    group. See ``documents`` for the handling of null or non-unique ids and duplicate rows.
    """
    content_ids = stored(assign_content_ids(docs, block_bytes))
    groups = stored(
        content_ids.groupBy("identity").agg(
            F.min("doc").alias("first"), count("*").alias("count")
        )
    )
    return skew_join(content_ids, groups, ["identity"], sizes=groups).select(
        "doc",
        "doc.doc_id",
        "identity",
        col("first.doc_id").alias("keep_id"),
        col("count").alias("group_size"),
        (col("doc") == col("first")).alias("kept"),
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace for comparison. The pattern skips single spaces, which are the common case."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def assign_content_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Assign each ``doc`` an integer ``identity``, shared if and only if the whitespace-normalized texts are equal.

    Each block of ``block_bytes`` is replaced by its rank among the distinct blocks. Pairs of adjacent ranks are then
    ranked the same way, level by level, until one rank remains per document. That rank and its level form the
    identity. Texts are shuffled once; later levels shuffle only integers.
    """
    blocks = map_columns(
        to_keyed_texts(docs),
        partial(_split_into_blocks, block_bytes),
        f"{_BLOCK_SCHEMA}, value binary",
    )
    levels = [_assign_global_ranks(blocks)]
    max_blocks = levels[0].agg(F.max("blocks")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_global_ranks(_pair_block_ranks(levels[-1].filter("blocks > 1")))
        )
    ids_by_level = [
        block_ranks.filter("blocks = 1").select(
            "doc", (col("name") * _MAX_LEVELS + level).alias("identity")
        )
        for level, block_ranks in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, ids_by_level).distinct()


def _pair_block_ranks(block_ranks: DataFrame) -> DataFrame:
    left, right = (F.max(when(col("side") == side, col("name"))) for side in (0, 1))
    paired = block_ranks.select(
        "doc",
        shiftright("position", 1).alias("position"),
        shiftright(col("blocks") + 1, 1).alias("blocks"),
        (col("position") % 2).alias("side"),
        "name",
    )
    return paired.groupBy("doc", "position", "blocks").agg(
        concat_ws(",", left, right).cast("binary").alias("value")
    )


def _assign_global_ranks(blocks: DataFrame) -> DataFrame:
    """Replace ``value`` with ``name``, its global dense rank, which is independent of the partitioning.

    The sort key starts with a hash (``route``) to keep range boundaries small; equality depends only on the bytes.
    Partition boundaries may fall between equal values, so a hot key is spread over many tasks. Each task ranks its
    values locally and emits the few at each end. A prefix sum over those gives each rank range its global offset.
    """
    hashed = blocks.withColumn("route", xxhash64("value"))
    sorted_blocks = hashed.repartitionByRange(
        "route", "doc", "position"
    ).sortWithinPartitions("route", "value")
    schema = f"{_BLOCK_SCHEMA}, part int, rank bigint, route bigint, value binary, length bigint"
    ranked = stored(map_columns(sorted_blocks, _rank_within_partition, schema))

    hash_window = Window.partitionBy("route").orderBy("value")
    is_continuation = lag("value").over(hash_window).eqNullSafe(col("value"))
    rank_ranges = ranked.filter("length IS NOT NULL").withColumns(
        {
            "tie": dense_rank().over(hash_window),
            "added": when(is_continuation, 0).otherwise(col("length")),
        }
    )
    # There are only about three rows per partition, so the unpartitioned window and the broadcast both stay small.
    offsets = rank_ranges.select(
        col("part").alias("of_part"),
        col("rank").alias("low"),
        (col("rank") + col("length")).alias("high"),
        (F.sum("added").over(Window.orderBy("route", "tie")) - col("length")).alias(
            "base"
        ),
    )
    join_condition = expr("part = of_part AND rank >= low AND rank < high")
    with_offsets = ranked.filter("length IS NULL").join(
        broadcast(offsets), join_condition
    )
    return with_offsets.selectExpr(
        "doc", "position", "blocks", "base + rank - low AS name"
    )


def _split_into_blocks(size: int, batches: Batches) -> ColumnBatches:
    for batch in rebatch_by_text_size(batches, 4 * 2**20):
        # Sentinel dots stop split() from stripping leading and trailing whitespace.
        texts = [
            b" ".join((b"." + text + b".").split())[1:-1]
            for text in batch["text"].to_pylist()
        ]
        starts_by_doc = [range(0, max(len(text), 1), size) for text in texts]
        counts = np.array([len(starts) for starts in starts_by_doc])
        values = [
            text[start : start + size]
            for text, starts in zip(texts, starts_by_doc)
            for start in starts
        ]
        doc_indices = np.repeat(np.arange(len(texts)), counts)
        yield batch["doc"].take(doc_indices), ranges(
            np.zeros_like(counts), counts
        ), counts[doc_indices], values


class _RankRun(NamedTuple):
    rank: int
    route: int | None
    value: bytes | None


def _rank_within_partition(batches: Batches) -> ColumnBatches:
    """Emit each row with its dense rank within the partition, followed by one summary row per rank range."""
    partition_id = TaskContext.get().partitionId()
    run = _RankRun(-1, None, None)
    head_runs = []
    tail_runs = []
    for batch in batches:
        ranks = []
        for value_hash, value in iter_rows([batch.select(["route", "value"])]):
            if value != run.value:
                tail_runs = tail_runs if value_hash == run.route else []
                run = _RankRun(run.rank + 1, value_hash, value)
                tail_runs.append(run)
                if not head_runs or head_runs[-1].route == head_runs[0].route:
                    head_runs.append(run)
            ranks.append(run.rank)
        nulls = pa.nulls(len(batch))
        yield batch["doc"], batch["position"], batch["blocks"], [partition_id] * len(
            batch
        ), ranks, nulls, nulls, nulls
    if boundary_runs := sorted({*head_runs, *tail_runs}):
        ranks, hashes, values = zip(*boundary_runs)
        nulls = pa.nulls(len(boundary_runs))
        yield nulls, nulls, nulls, [partition_id] * len(
            boundary_runs
        ), ranks, hashes, values, np.diff([*ranks, run.rank + 1])
