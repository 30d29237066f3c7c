import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from classmill.llm import sharding
from classmill.llm.queries import document_shards
from classmill.llm.sharding import assign_shards, jump_hash, shard_for_key
from tests.builders import (
    create_df,
    get_max_partition_rows,
    read_stored_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS


def reference_jump_hash(key, num_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2.0**31 / ((key >> 33) + 1)))
    return bucket


def assert_slots_are_contiguous(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("usual_jumps", [1, 24])
def test_jump_hash_matches_published_algorithm(spark, monkeypatch, usual_jumps):
    monkeypatch.setattr(sharding, "_USUAL_JUMPS", usual_jumps)
    rng = random.Random(0)
    bucket_counts = (1, 2, 8, 9, 1000)
    seeds = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(500)),
        ]
    )
    result = create_df(spark, "seed bigint", zip(seeds)).select(
        "seed", *(jump_hash(col("seed"), n) for n in bucket_counts)
    )
    assert collect_sorted_rows(result) == [
        (seed, *(reference_jump_hash(seed, n) for n in bucket_counts)) for seed in seeds
    ]


def test_adding_ninth_shard_moves_only_one_ninth_of_documents(spark, data_dir):
    result = document_shards(spark, data_dir)
    rows = sorted(result.collect())
    texts = sorted(
        (row["doc_id"], row["text"].encode())
        for row in read_stored_rows(data_dir, "documents")
    )
    assert [row[:4] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_slots_are_contiguous(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    shard_sizes = Counter(row.grown_shard for row in rows)
    assert [shard_sizes[shard] / len(rows) for shard in range(9)] == pytest.approx(
        [1 / 9] * 9, abs=0.035
    )


def test_hot_key_slots_are_assigned_deterministically_without_skew(spark, request):
    skewed_df = spark.range(12_000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) AS source"
    )
    baseline_rows = collect_sorted_rows(assign_shards(skewed_df, "source", 2))
    request.getfixturevalue("many_tasks")
    sharded = assign_shards(skewed_df.repartition(5), "source", 2)
    assert collect_sorted_rows(sharded) == baseline_rows
    assert sharded.filter("source = 'hot'").select("shard").distinct().count() == 1
    assert get_max_partition_rows(sharded) < 12_000 / 5


def test_widening_key_type_preserves_shard_assignment(spark):
    assert (
        spark.range(100)
        .filter(shard_for_key(col("id"), 7) != shard_for_key(col("id").cast("int"), 7))
        .isEmpty()
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, "doc_id", 3)
    assert sharded.columns == [*odd_docs.drop("shard").columns, "shard", "slot"]
    rows = sharded.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(EDGE_CASE_ROWS))
    assert_slots_are_contiguous(rows)
    assert assign_shards(no_docs, "doc_id", 3).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(no_docs, "doc_id", 0)
