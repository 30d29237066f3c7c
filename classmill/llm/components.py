"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set

from classmill.functions.batches import chunk_by_size
from classmill.llm.storage import stored
from classmill.llm.tasks import Batches, ColumnBatches, map_columns
from classmill.operators.joins import skew_join

# Multiplying by an odd number permutes the 64-bit integers; multiplying by its modular inverse restores them.
_PERMUTATION_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_INVERSE_MULTIPLIER = np.uint64(pow(int(_PERMUTATION_MULTIPLIER), -1, 2**64)).view(
    np.int64
)
_EDGE_BATCH_BYTES = 16 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` must be a materialized DataFrame with columns ``a`` and ``b``.

    Each iteration range-partitions the edges evenly, which co-locates a node with its neighbours and spreads
    high-degree nodes over many tasks. Each task contracts its local components. Nodes that appear in several tasks
    connect those results, forming a much smaller graph for the next iteration. The number of iterations is
    logarithmic in the size of the graph.
    """
    label_levels = []
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        partitioned = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
            "a"
        )
        local_roots = map_columns(
            partitioned, _contract_edges, "node bigint, root bigint"
        )
        roots = stored(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        labelled = roots.withColumn("component", array_min("roots"))
        label_levels.append(labelled.select("node", "component"))
        if roots.filter("size(roots) > 1").isEmpty():
            break
        edges = (
            labelled.selectExpr("component AS a", "explode(roots) AS b")
            .filter("a != b")
            .distinct()
        )

    result = label_levels.pop()
    for labels in reversed(label_levels):
        joined = skew_join(
            labels, result.toDF("component", "merged"), ["component"], "left"
        )
        result = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return stored(result) if label_levels else result


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = indices[: len(src)], indices[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]


def _contract_edges(batches: Batches) -> ColumnBatches:
    for chunk in chunk_by_size(batches, lambda batch: batch.nbytes, _EDGE_BATCH_BYTES):
        edges = pa.Table.from_batches(chunk)
        # Permute node ids before choosing roots; otherwise a chain of increasing ids would barely shrink.
        nodes, roots = local_components(
            edges["a"].to_numpy() * _PERMUTATION_MULTIPLIER,
            edges["b"].to_numpy() * _PERMUTATION_MULTIPLIER,
        )
        yield nodes * _INVERSE_MULTIPLIER, roots * _INVERSE_MULTIPLIER
