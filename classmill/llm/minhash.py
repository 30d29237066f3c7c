"""Near-duplicate paragraph detection: MinHash LSH generates candidates and exact Jaccard similarity verifies them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from classmill.functions.batches import chunk_by_size
from classmill.llm.components import local_components
from classmill.llm.storage import stored
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    iter_rows,
    rebatch_by_text_size,
)
from classmill.llm.words import mix64, iter_shingles, split_on_whitespace
from classmill.operators.joins import skew_join

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LSHBanding:
    """A MinHash signature layout of ``bands`` by ``rows``. Two sets collide if they agree on all rows of any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = 64
    ) -> LSHBanding:
        """Choose the longest bands that reach ``recall`` at ``similarity``, to minimize false positives."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per set of hashes. Sets are concatenated in ``shingles`` and must be non-empty."""
        values = (shingles >> 32).astype(np.uint32)
        coefficients = mix64(
            mix64(np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64))
        ).astype(np.uint32)
        keys = np.empty((len(starts), self.bands), np.uint64)
        for band, permutations in enumerate(
            coefficients.reshape(self.bands, self.rows, 2)
        ):
            key = mix64(np.full(len(starts), band + 1, np.uint64))
            for multiplier, offset in permutations:
                key = mix64(
                    key
                    + np.minimum.reduceat(values * (multiplier | 1) + offset, starts)
                )
            keys[:, band] = key
        return keys.view(np.int64)


def link_similar_paragraphs(
    paragraphs: DataFrame,
    texts: DataFrame,
    similarity: float,
    shingle_words: int,
    block_words: int = 50_000,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all colliding pairs of at least ``similarity``.

    ``paragraphs`` is a materialized DataFrame with each distinct paragraph's ``key``, ``n_words``, ``copies`` and
    ``buckets``. ``texts`` has ``key`` and ``text``, may contain duplicates, and is scanned once.

    Candidate pairs are never materialized as rows. Each bucket is split into blocks of about ``block_words`` words. A
    task compares a block's members and the bucket's representative (``leader``, the member with the most copies) and
    returns a spanning forest. This fully resolves single-block buckets. Larger buckets are then compared one block
    pair at a time, skipping comparisons that cannot add a connection: between near-duplicates already connected to
    the representative, and between texts that share a passage but have too many unique shingles to match.
    """
    banded = paragraphs.select(
        "key", "n_words", "copies", explode("buckets").alias("bucket")
    )
    shared_buckets = stored(banded.groupBy("bucket").count().filter("count > 1"))
    members = stored(
        skew_join(
            banded, shared_buckets.select("bucket"), ["bucket"], sizes=shared_buckets
        )
    )
    candidate_keys = members.select("key", "copies").distinct()
    contents = stored(texts.dropDuplicates(["key"]).join(candidate_keys, "key"))
    verify = partial(
        _verify_candidates,
        contents,
        partial(_compare_block_pairs, similarity, shingle_words),
    )

    leader = min_by("key", struct(-col("copies"), "key")).alias("leader")
    num_blocks = ceil(F.sum("n_words") / block_words).alias("blocks")
    buckets = members.groupBy("bucket").agg(leader, num_blocks)
    with_leader = skew_join(members, buckets, ["bucket"], sizes=shared_buckets)
    initial_tiles = with_leader.groupBy("bucket", "leader", pmod("key", "blocks")).agg(
        collect_list("key").alias("keys")
    )
    edges = verify(
        initial_tiles.select(array_union("keys", array("leader")).alias("keys"))
    )

    if buckets.filter("blocks > 1").isEmpty():
        return edges
    leader_edges = edges.select(
        col("a").alias("key"), col("b").alias("leader"), lit(True).alias("settled")
    )
    candidates = with_leader.filter("blocks > 1 AND key != leader").join(
        leader_edges, ["key", "leader"], "left"
    )
    candidates = stored(
        candidates.select("bucket", "key", "n_words", "settled").fillna(
            {"settled": False}
        )
    )
    pruned = stored(_prune_candidates(candidates, contents, similarity, shingle_words))
    return edges.unionByName(verify(_candidate_block_pairs(pruned, block_words)))


def _prune_candidates(
    candidates: DataFrame, contents: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Drop candidates that cannot match any other, and flag as ``apart`` a subset that cannot match each other.

    Neither bound discards a true match. A paragraph's unique shingles (counted in ``own``) occur in no other
    candidate, so they contribute to the Jaccard union but never to the intersection.
    """
    texts = contents.join(candidates, "key", "left_semi").select("key", "text")
    shingles = map_columns(
        texts,
        partial(_hash_shingles, shingle_words),
        "key bigint, size int, shingle bigint",
    )
    paragraph_aggs = [F.max(name).alias(name) for name in ("key", "size")]
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(*paragraph_aggs, F.count("*").alias("holders"))
        .filter("holders = 1")
    )
    with_counts = candidates.join(
        unique_shingles.groupBy("key", "size").agg(F.count("*").alias("own")),
        "key",
        "left",
    )
    size = coalesce("size", lit(1))
    num_unique = coalesce("own", lit(0))
    eligible = with_counts.filter((size - num_unique) / size >= similarity)
    return eligible.select(
        *candidates.columns,
        ((size - num_unique) / (size + num_unique) < similarity).alias("apart"),
    )


def _hash_shingles(shingle_words: int, batches: Batches) -> ColumnBatches:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = [
            set(iter_shingles(split_on_whitespace(text), shingle_words))
            for text in batch["text"].to_pylist()
        ]
        sizes = list(map(len, shingle_sets))
        hashes = np.fromiter(
            map(xxh64_intdigest, chain.from_iterable(shingle_sets)), np.uint64
        )
        yield np.repeat(batch["key"].to_numpy(), sizes), np.repeat(
            sizes, sizes
        ), hashes.view(np.int64)


def _candidate_block_pairs(candidates: DataFrame, block_words: int) -> DataFrame:
    """Return the ``keys`` of each block pair (tile) in a bucket, unless both are ``settled`` or both are ``apart``.

    All members of a block have the same two flags (``kind``), encoded in the two lowest bits of the block id.
    """
    with_kind = candidates.withColumn("kind", expr("int(settled) + 2 * int(apart)"))
    word_counts = [
        F.sum(when(col("kind") == kind, col("n_words")).otherwise(0))
        for kind in range(4)
    ]
    block_counts = with_kind.groupBy("bucket").agg(
        array(*[ceil(total / block_words) for total in word_counts]).alias("counts")
    )
    block_id = expr("4 * pmod(key, counts[kind]) + kind AS block")
    by_block = skew_join(with_kind, block_counts, ["bucket"]).groupBy(
        "bucket", "counts", block_id
    )
    partners_sql = "filter(sequence(0, 4 * array_max(counts)), n -> (n & block & 3) = 0 AND n DIV 4 < counts[int(n & 3)])"
    replicated = by_block.agg(collect_list("key").alias("keys")).withColumn(
        "partner", explode(expr(partners_sql))
    )
    tiles = replicated.groupBy(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    return tiles.agg(flatten(collect_list("keys")).alias("keys"))


def _verify_candidates(
    contents: DataFrame, compare: partial, tiles: DataFrame
) -> DataFrame:
    # Similar paragraphs collide in most bands, so deduplicate the tiles to compare each set only once.
    distinct_tiles = tiles.select(sort_array("keys").alias("keys")).distinct()
    members = stored(
        distinct_tiles.select(
            xxhash64("keys").alias("tile"), explode("keys").alias("key")
        )
    )
    partitioned = skew_join(members, contents, ["key"]).repartition("tile")
    leader_first = partitioned.sortWithinPartitions(
        "tile", desc("copies"), "key"
    ).select("tile", "key", "text")
    return stored(map_columns(leader_first, compare, "a bigint, b bigint").distinct())


def _compare_block_pairs(
    similarity: float, shingle_words: int, batches: Batches
) -> ColumnBatches:
    """Link each paragraph to the first member of its connected component in the tile's similarity graph."""

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            _, keys, texts = zip(*rows)
            is_similar = (
                jaccard_matrix(
                    [
                        iter_shingles(split_on_whitespace(text), shingle_words)
                        for text in texts
                    ]
                )
                >= similarity
            )
            for member, root in zip(
                *local_components(*np.nonzero(np.triu(is_similar, 1)))
            ):
                if member != root:
                    yield keys[member], keys[root]

    for chunk in chunk_by_size(iter_edges(), lambda _: 0):
        yield zip(*chunk)


def jaccard_matrix(shingle_sets: list[Iterator[bytes]]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities using a matrix product over the shingles shared between sets."""
    shingle_to_id: dict[bytes, int] = {}
    id_counter = count()
    encoded_sets = [
        np.fromiter(set(map(shingle_to_id.setdefault, shingles, id_counter)), np.int64)
        for shingles in shingle_sets
    ]
    sizes = np.array([len(ids) for ids in encoded_sets])
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingles = np.concatenate(encoded_sets)

    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    columns = np.cumsum(is_shared)[shingles[is_shared[shingles]]] - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _SHINGLE_BATCH_SIZE):
        in_batch = columns // _SHINGLE_BATCH_SIZE == start // _SHINGLE_BATCH_SIZE
        incidence = np.zeros(
            (len(shingle_sets), min(num_shared - start, _SHINGLE_BATCH_SIZE)),
            np.float32,
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
