import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from classmill.llm.components import connected_components
from classmill.llm.documents import doc_key, filter_kept_documents, merge_spans
from classmill.llm.storage import stored
from classmill.operators.joins import skew_join
from tests.builders import create_df, get_max_partition_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, groups


def test_components_match_reference_on_chains_stars_and_self_loops(spark, many_tasks):
    rng = random.Random(0)
    random_nodes = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    edges = [
        *zip(random_nodes, random_nodes[1:]),
        *((n, n + 1) for n in range(300)),
        *((-1, -n) for n in range(2, 2000)),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ] + [(5000, 5000)] * 2
    result = connected_components(create_df(spark, "a bigint, b bigint", edges))
    members = result.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in members} == groups(edges)
    assert all(
        component in nodes and len(set(nodes)) == len(nodes)
        for component, nodes in members
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, "a bigint, b bigint", [])).isEmpty()


def test_skew_join_spreads_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = (
        skewed_df.filter("key % 5 != 4").groupBy("key").agg(F.min("id").alias("first"))
    )
    joined = skew_join(skewed_df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_rows(joined) < 30_000 / 5


def test_merges_adjacent_and_overlapping_spans(spark):
    spans = [(1, 0, 10), (1, 2, 3), (1, 10, 12), (1, 13, 14), (1, 13, 14), (2, 5, 6)]
    merged = merge_spans(create_df(spark, "doc int, start int, end int", spans))
    assert collect_sorted_rows(merged) == [(1, [(0, 12), (13, 14)]), (2, [(5, 6)])]


@pytest.mark.parametrize("max_keys", [0, 100])
def test_filter_kept_documents_deduplicates_and_preserves_schema(
    odd_docs, monkeypatch, max_keys
):
    monkeypatch.setattr("classmill.llm.documents.MAX_BROADCAST_KEYS", max_keys)
    keep_flag = expr("doc_id = 4 OR doc_id IS NULL OR text IS NULL AS kept")
    filtered_docs = filter_kept_documents(
        odd_docs, odd_docs.select(doc_key(), keep_flag).distinct()
    )
    assert filtered_docs.dtypes == odd_docs.dtypes
    rows = collect_sorted_rows(filtered_docs.select("doc_id", "text"))
    assert len(rows) == 5
    assert set(rows) == {row for row in EDGE_CASE_ROWS if row[0] in (1, 4, None)}


def test_stored_writes_to_session_checkpoint_dir(spark):
    original_conf = dict(spark.conf.getAll)
    files = stored(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
    assert original_conf.items() <= spark.conf.getAll.items()
