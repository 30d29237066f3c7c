"""Tests for tokenization, token files and sequence packing."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from classmill.llm import token_files
from classmill.llm import tokenizer as tokenizing
from classmill.llm.packing import (
    find_best_packing,
    pack_documents,
    unpack_sequences,
    pack_sum_of_squares,
)
from classmill.llm.queries import packed_documents, token_file_audit
from classmill.llm.token_files import read_token_files, write_token_files
from classmill.llm.tokenizer import Encoder
from tests.builders import read_stored_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *"  \n\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000é語\U0001f600.1",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def standard_ids(data_dir, plain_ids):
    return dict(
        sorted(
            (row["doc_id"], plain_ids(row["text"]))
            for row in read_stored_rows(data_dir, "documents")
        )
    )


@pytest.fixture(
    scope="module",
    params=[("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
)
def encoder(request, tokenizer_path):
    name, plain_specials = request.param
    return Encoder(
        Path(tokenizer_path).with_stem(name).read_text(encoding="utf-8"), plain_specials
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts], end_id=7)
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_encodes_many_uncached_words_and_invalid_utf8(encoder):
    # The invalid UTF-8 is synthetic test data.
    texts = [
        generate_text(3000, 7).encode(),
        b"cut \xe8\xaa off \xff\xfe twice \xc3",
        b"\xa9 rest",
    ]
    ids, offsets = encoder.encode(texts)
    expected = [
        encoder.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    cached_ids, _ = encoder.encode([generate_text(500).encode()])
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 0)
    assert np.array_equal(encoder.encode([generate_text(500).encode()])[0], cached_ids)


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_part_files_are_flat_arrays_that_concatenate_to_full_corpus(
    spark, tmp_path, many_tasks, tokenizer_path, plain_ids, end_id, id_bytes
):
    rows = [
        (doc_id * 37 % 101 - 50, generate_text(doc_id, doc_id)) for doc_id in range(101)
    ]
    parts = sorted(
        write_token_files(
            documents(spark, rows), str(tmp_path), tokenizer_path, end_id
        ).collect()
    )
    assert len(parts) > 5
    actual = []
    for part in parts:
        assert (part.doc_base, part.token_base) == (
            len(actual),
            sum(len(ids) for _, ids in actual),
        )
        tokens = np.memmap(tmp_path / f"{part.name}.tokens", f"<u{id_bytes}", "r")
        offsets = np.memmap(tmp_path / f"{part.name}.offsets", "<u8", "r")
        doc_ids = np.memmap(tmp_path / f"{part.name}.docs", "<i8", "r")
        actual += [
            (doc_id, tokens[start:end].tolist())
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        ]
    assert actual == [
        (doc_id, [*plain_ids(text), end_id]) for doc_id, text in sorted(rows)
    ]
    starts = accumulate((len(ids) for _, ids in actual), initial=0)
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids))
        for (doc_id, ids), start in zip(actual, starts)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected


def test_ignores_failed_attempt_files_and_rejects_overwrite(
    spark, tmp_path, tokenizer_path, monkeypatch
):
    original_write_part = token_files._write_part

    def fail_after_writing(*args):
        yield from original_write_part(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    monkeypatch.setattr(token_files, "_write_part", fail_after_writing)
    docs = documents(spark, [(1, "a"), (2, "b")])
    write_token_files(docs, str(tmp_path), tokenizer_path, 2)
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)).drop("token_ids")
    ) == [(1, 0, 2), (2, 2, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), tokenizer_path, 2)


def test_standard_documents_round_trip_through_token_files(
    spark, data_dir, standard_ids
):
    starts = accumulate((len(ids) + 1 for ids in standard_ids.values()), initial=0)
    assert collect_sorted_rows(token_file_audit(spark, data_dir)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 2])))
        for (doc_id, ids), start in zip(standard_ids.items(), starts)
    ]


def test_token_files_handle_edge_case_rows(
    spark, tmp_path, odd_docs, no_docs, tokenizer_path, plain_ids
):
    write_token_files(odd_docs, f"{tmp_path}/odd", tokenizer_path, 2)
    rows = read_token_files(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        -5,
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        2**63 - 1,
        None,
        None,
    ]
    expected = Counter(
        (doc_id, pack_token_ids([*plain_ids(text), 2]))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.token_ids) for row in rows) == expected
    assert write_token_files(no_docs, f"{tmp_path}/empty", tokenizer_path, 2).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/empty").isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_each_bin_assignment_minimizes_sum_of_squares(seed):
    rng, gaps = random.Random(seed), []
    sizes = [rng.randint(1, 12) for _ in range(150)]

    def sum_of_squares(candidate_gaps):
        return sum(
            num_bins**2 for gap, num_bins in Counter(candidate_gaps).items() if gap
        )

    for size in sizes:
        candidate_bins = sorted(
            (gap, index) for index, gap in enumerate([*gaps, 12]) if gap >= size
        )
        gaps = min(
            (
                [*gaps[:index], gap - size, *gaps[index + 1 :]]
                for gap, index in candidate_bins
            ),
            key=sum_of_squares,
        )
    bins = pack_sum_of_squares(sizes, range(150), 12)
    assert sorted(item for items in bins for item in items) == list(range(150))
    assert sorted(12 - sum(sizes[item] for item in items) for items in bins) == sorted(
        gaps
    )


def test_packing_is_near_optimal_where_best_fit_decreasing_is_not():
    # Best-fit decreasing needs 350 bins for this input: 150 with two 4s and 200 with three 3s.
    assert 300 <= len(find_best_packing([4, 3, 3] * 300, 10)) <= 303


def test_standard_documents_are_packed_losslessly_with_little_padding(
    spark, data_dir, standard_ids
):
    rows = sorted(packed_documents(spark, data_dir).collect())
    assert sorted({row.doc_id for row in rows}) == list(standard_ids)
    for doc_id, pieces in groupby(rows, lambda row: row.doc_id):
        ids = [*standard_ids[doc_id], 0]
        ends = list(range(len(ids), 0, -2048))[::-1]
        assert [row[1:5] for row in pieces] == [
            (
                piece_index,
                start,
                end - start,
                zlib.crc32(pack_token_ids(ids[start:end])),
            )
            for piece_index, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert len(sequence_lengths) <= 1.03 * math.ceil(sequence_lengths.total() / 2048)


def test_packing_is_independent_of_partitioning(spark, tokenizer_path, request):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(300)]
    )
    baseline_rows = collect_sorted_rows(
        pack_documents(docs, tokenizer_path, capacity=32, group_pieces=100)
    )
    assert len({row[0] for row in baseline_rows}) == len(baseline_rows)
    request.getfixturevalue("many_tasks")
    assert (
        collect_sorted_rows(
            pack_documents(
                docs.repartition(5), tokenizer_path, capacity=32, group_pieces=100
            )
        )
        == baseline_rows
    )


def test_packing_handles_edge_case_rows(odd_docs, no_docs, tokenizer_path, plain_ids):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*plain_ids(text), 0]
        expected.update(
            (doc_id, pack_token_ids(ids[max(end - 2048, 0) : end]))
            for end in range(len(ids), 0, -2048)
        )
    pieces = unpack_sequences(pack_documents(odd_docs, tokenizer_path)).select(
        "doc_id", "token_ids"
    )
    assert Counter(collect_sorted_rows(pieces)) == expected
    assert pack_documents(no_docs, tokenizer_path).isEmpty()
