import random
import re

import pytest

from classmill.llm import decontamination
from classmill.llm.decontamination import find_contamination
from classmill.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks
from tests.builders import create_df, collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    ascii_lower,
    documents,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items, containment):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        window_size = min(len(item_words), 10)
        ngram_size = min(window_size, 3)
        offsets = range(window_size - ngram_size + 1)
        for window in (
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                num_matches = sum(
                    window[i : i + ngram_size]
                    == words[start + i : start + i + ngram_size]
                    for i in offsets
                )
                if num_matches >= containment * len(offsets):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("containment", "sieve_bits"), [(1.0, 2**27), (1.0, 64), (0.6, 2**27)]
)
def test_prefix_filter_has_no_false_negatives(
    spark, monkeypatch, containment, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(0)

    def make_text(num_words):
        return "".join(
            rng.choice("aAb" * 9 + "é") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        *enumerate(make_text(num_words) for num_words in (0, 6, 8, 9, 10, 11, 14, 20)),
        (8, "é é"),
        (9, "é"),
    ]
    rows = [(doc_id, make_text(doc_id % 45)) for doc_id in range(200)]
    result = find_contamination(
        documents(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        containment=containment,
    )
    assert collect_sorted_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == [
        (doc_id, *brute_force_contamination(text, items, containment))
        for doc_id, text in rows
    ]


def test_common_phrase_generates_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_verified = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda df: candidate_counts.append(df.count()) or original_verified(df),
    )
    phrase = "which of the following is the best answer to"
    rows = [
        (0, f"{phrase} this"),
        *((doc_id, f"{phrase} {generate_text(5, doc_id)}") for doc_id in range(1, 300)),
    ]
    result = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, [(1, f"{phrase} this")])
    )
    assert (
        collect_sorted_rows(result.filter("contaminated").select("doc_id", "hits")),
        candidate_counts,
    ) == ([(0, [(0, 10)])], [1])


def test_standard_documents_match_sql(spark, data_dir):
    assert_matches_sql(benchmark_leaks(spark, data_dir), BENCHMARK_LEAKS_SQL, data_dir)


def test_lists_items_as_text_and_case_folds_only_ascii(spark, tmp_path):
    items = [
        (2, "Two words"),
        (10, "two-WORDS!"),
        (3, "É"),
        (4, "?!"),
        (5, None),
        (6, generate_text(12)),
    ]
    texts = [
        None,
        "",
        "two words",
        "two",
        "words",
        "é",
        "É",
        "two\xa0words",
        generate_text(9),
        generate_text(10),
        generate_text(40),
    ]
    create_df(spark, ITEMS_SCHEMA, items).write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, enumerate(texts)).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_sql(
        benchmark_leaks(spark, str(tmp_path)), BENCHMARK_LEAKS_SQL, str(tmp_path)
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    suffix = " ".join(LONG_TEXT.split()[-11:])
    items = [
        (1, generate_text(20, 1)),
        (1, generate_text(20, 1)),
        (None, generate_text(10, 3)),
        (2, None),
        (3, suffix),
    ]
    benchmark = with_clashing_columns(create_df(spark, ITEMS_SCHEMA, items))
    assert collect_sorted_rows(
        find_contamination(odd_docs, benchmark).select(
            "doc_id", "n_words", "hits", "item_ids"
        )
    ) == [
        (None, 80, [(0, 10)], []),
        (None, 80, [(0, 20)], [1]),
        (-5, 2, [], []),
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 0, [], []),
        (4, 80, [], []),
        (4, 80, [(0, 20)], [1]),
        (6, 250_000, [(249_989, 250_000)], [3]),
        (2**63 - 1, 250_000, [(249_989, 250_000)], [3]),
    ]
    assert find_contamination(no_docs, benchmark).isEmpty()
    assert (
        collect_sorted_rows(
            find_contamination(odd_docs, create_df(spark, ITEMS_SCHEMA, [])).select(
                "contaminated"
            )
        )
        == [(False,)] * 10
    )
