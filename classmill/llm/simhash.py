"""Near-duplicate document detection using SimHash fingerprints and BK-tree search."""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from xxhash import xxh64_intdigest

from classmill.llm.bk_tree import BKTree
from classmill.llm.components import connected_components, local_components
from classmill.llm.documents import DOC_KEY_FIELD, to_keyed_texts
from classmill.llm.storage import stored
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    rebatch_by_text_size,
)
from classmill.llm.words import iter_shingles, split_on_whitespace
from classmill.operators.joins import skew_join

_SHINGLE_SEED = 42
_HASH_BATCH_SIZE = 2**15
_BYTES_PER_NODE = 12


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc``, ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size`` and ``kept``, which is true for the first document of each group. Null texts and texts without words
    get fingerprint zero and are matched normally. See ``documents`` for how irregular ids and duplicate rows are handled.

    Fingerprints are deduplicated before the search, so exact duplicates are searched only once.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words).distinct())
    unique_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc").alias("first"), count("*").alias("count")
        )
    )
    components = connected_components(
        link_similar_fingerprints(unique_fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    matched = unique_fingerprints.join(components, "fingerprint")
    component_stats = matched.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("count").alias("count")
    )
    unmatched = unique_fingerprints.join(components, "fingerprint", "left_anti")
    groups = (
        skew_join(components, component_stats, ["component"])
        .drop("component")
        .unionByName(unmatched)
    )
    return skew_join(
        fingerprints, groups, ["fingerprint"], sizes=unique_fingerprints
    ).select(
        "doc",
        "doc.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("count").alias("group_size"),
        (col("doc") == col("first")).alias("kept"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc`` and its 64-bit ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes."""
    return map_columns(
        to_keyed_texts(docs),
        partial(_fingerprint_texts, shingle_words),
        f"{DOC_KEY_FIELD}, fingerprint bigint",
    )


def link_similar_fingerprints(
    unique_fingerprints: DataFrame,
    max_distance: int,
    tree_size: int = 1024,
    broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all ``fingerprint`` pairs within ``max_distance``.

    When split into max_distance + 2 bit fields, two such fingerprints match on at least two fields. Each pair of
    fields is therefore used as a shard key, and a fingerprint probes only the trees in its own shards. Large shards
    are split into several trees of about ``tree_size`` values, each searched in its own task.

    The trees are broadcast if their size, estimated from the node count, fits in ``broadcast_bytes``. Otherwise a
    sort-merge join shuffles each tree to only the tasks that search it.
    """
    masks = _field_pair_masks(max_distance)
    n_nodes = unique_fingerprints.count() * len(masks)
    n_shards = 1 + math.ceil(2 * n_nodes / tree_size)
    shard_ids = [
        pmod(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)), n_shards)
        for mask in masks
    ]
    sharded = unique_fingerprints.select(
        "fingerprint", explode(array_distinct(array(*shard_ids))).alias("shard")
    )

    shard_sizes = sharded.groupBy("shard").count()
    tree_id = pmod(xxhash64("fingerprint"), ceil(col("count") / tree_size)).alias(
        "tree"
    )
    grouped_by_tree = skew_join(
        sharded, shard_sizes, ["shard"], sizes=shard_sizes
    ).groupBy("shard", tree_id)
    tree_values = grouped_by_tree.agg(
        sort_array(collect_list("fingerprint")).alias("values")
    )
    schema = "shard bigint, tree bigint, nodes array<bigint>, edges array<int>"
    trees = stored(map_columns(tree_values, _build_trees, schema))

    probes = trees.selectExpr(
        "shard", "explode(sequence(0, tree)) AS tree", "nodes AS probes"
    )
    hinted_trees = (
        broadcast(trees)
        if n_nodes * _BYTES_PER_NODE <= broadcast_bytes
        else trees.hint("merge")
    )
    search_inputs = probes.join(hinted_trees, ["shard", "tree"]).select(
        "nodes", "edges", "probes"
    )
    return stored(
        map_columns(
            search_inputs, partial(_search_trees, max_distance), "a bigint, b bigint"
        ).distinct()
    )


def _field_pair_masks(max_distance: int) -> list[int]:
    n_fields = max_distance + 2
    field_masks = [
        2**high - 2**low
        for low, high in pairwise(64 * i // n_fields for i in range(n_fields + 1))
    ]
    return (
        np.array([a | b for a, b in combinations(field_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _fingerprint_texts(shingle_words: int, batches: Batches) -> ColumnBatches:
    for batch in rebatch_by_text_size(batches):
        bits = [
            _majority_bits(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch["doc"], np.packbits(bits).view(np.int64)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    shingles = iter_shingles(split_on_whitespace(text), shingle_words)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _build_trees(batches: Batches) -> ColumnBatches:
    for batch in batches:
        trees = [BKTree.build(row.values.to_numpy()) for row in batch["values"]]
        edges = [tree.edges.astype(np.int32) for tree in trees]
        yield batch["shard"], batch["tree"], [tree.nodes for tree in trees], edges


def _search_trees(radius: int, batches: Batches) -> ColumnBatches:
    for batch in batches:
        for row in zip(*batch.columns):
            nodes, edges, probes = (cell.values.to_numpy() for cell in row)
            fingerprints, roots = local_components(
                *BKTree(nodes, edges).search(probes, radius)
            )
            if (is_non_root := fingerprints != roots).any():
                yield fingerprints[is_non_root], roots[is_non_root]
