import re
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from classmill.llm import exact_dedup
from classmill.llm.exact_dedup import find_exact_duplicates, assign_content_ids
from classmill.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.builders import get_max_partition_rows, collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpus import documents, groups, generate_text

# Every string of up to five of these characters, so that blocks repeat in every order and at every boundary.
SMALL_TEXTS = [
    "".join(chars) for length in range(6) for chars in product("aé \n", repeat=length)
]


def assert_identities_match_texts(content_ids, texts):
    by_content_id = groups(
        (doc.doc_id, f"name {content_id}") for doc, content_id in content_ids.collect()
    )
    by_text = groups(
        (doc_id, re.sub("[ \n]+", " ", text)) for doc_id, text in enumerate(texts)
    )
    assert {group & set(range(len(texts))) for group in by_content_id} == {
        group & set(range(len(texts))) for group in by_text
    }


def test_content_ids_match_iff_texts_match_regardless_of_partitioning(spark, request):
    docs = documents(spark, enumerate(SMALL_TEXTS))
    single_task_ids = assign_content_ids(docs, block_bytes=3)
    assert_identities_match_texts(single_task_ids, SMALL_TEXTS)
    request.getfixturevalue("many_tasks")
    assert collect_sorted_rows(
        assign_content_ids(docs, block_bytes=3)
    ) == collect_sorted_rows(single_task_ids)


def test_hash_collisions_do_not_merge_distinct_texts(spark, many_tasks, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: pmod(original_xxhash64(*columns), 3)
    )
    assert_identities_match_texts(
        assign_content_ids(documents(spark, enumerate(SMALL_TEXTS)), block_bytes=5),
        SMALL_TEXTS,
    )


def test_hot_block_does_not_cause_partition_skew(spark, many_tasks, monkeypatch):
    max_partition_sizes = []
    original_stored = exact_dedup.stored
    monkeypatch.setattr(
        exact_dedup,
        "stored",
        lambda df: max_partition_sizes.append(get_max_partition_rows(df))
        or original_stored(df),
    )
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id)) AS text"
    )
    result = find_exact_duplicates(docs)
    assert collect_sorted_rows(
        result.filter("group_size > 1").groupBy("keep_id", "group_size", "kept").count()
    ) == [
        (1, 4000, False, 3999),
        (1, 4000, True, 1),
    ]
    assert max(*max_partition_sizes, get_max_partition_rows(result)) < 12_000 / 4


def test_standard_documents_match_sql(spark, data_dir):
    assert_matches_sql(exact_copies(spark, data_dir), EXACT_COPIES_SQL, data_dir)


def test_collapses_only_ascii_whitespace_without_trimming(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n\v\fb",
        "a\tb",
        " a b",
        "a b\n",
        "A b",
        "a\xa0b",
        "a\x1cb",
        "a\x85b",
    ]
    documents(
        spark, enumerate([*texts, generate_text(2000), generate_text(2000) + "x"])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        exact_copies(spark, str(tmp_path)), EXACT_COPIES_SQL, str(tmp_path)
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert collect_sorted_rows(
        find_exact_duplicates(odd_docs).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    ) == [
        (None, None, 1, True),
        (None, 4, 2, False),
        (-5, -5, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (4, 4, 2, True),
        (6, 6, 2, True),
        (2**63 - 1, 6, 2, False),
    ]
    assert find_exact_duplicates(no_docs).isEmpty()
