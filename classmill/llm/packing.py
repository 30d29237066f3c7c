"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, count, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, octet_length, pmod, xxhash64

from classmill.functions.batches import chunk_by_size
from classmill.llm.documents import DOC_KEY_FIELD, to_keyed_texts, text_or_empty
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    iter_rows,
    rebatch_by_text_size,
)
from classmill.llm.tokenizer import ENCODE_BATCH_BYTES, SharedTokenizer

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"
)

# A rough estimate, used only to choose the number of groups.
_BYTES_PER_TOKEN = 4

# For each fraction, items larger than that fraction of the capacity go first, by descending size; the rest stay unsorted.
# Small inputs pack best fully sorted, but long runs of small, equal-sized items leave many bins half full.
_SORTED_FRACTIONS = (0, 1 / 6, 1 / 3, 1 / 2)


class _Piece(NamedTuple):
    group: int
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack every token exactly once into sequences of up to ``capacity``.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` as little-endian uint32 values,
    and its ``pieces``, each with ``doc_id``, ``piece``, ``start`` in the document, ``length`` and ``offset``.

    Only documents longer than the capacity are split: the first piece holds the remainder and the rest are full.
    Null or empty text yields only the end token. Null ids and duplicate rows are packed like any other row, other
    columns are ignored, and empty input produces no sequences.

    Pieces are hash-partitioned into groups of about ``group_pieces`` in a single shuffle, and each group is packed
    in its own task. The result does not depend on the input partitioning.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    shuffle_dtype = tokenizer.id_type(end_id)
    tokenize = partial(_tokenize_and_split, tokenizer, end_id, capacity, shuffle_dtype)
    pieces = map_columns(
        to_keyed_texts(docs),
        tokenize,
        f"{DOC_KEY_FIELD}, piece int, start bigint, length bigint, ids binary",
    )

    estimated_pieces = docs.agg(
        F.sum(1 + octet_length(text_or_empty()) / (_BYTES_PER_TOKEN * capacity))
    ).first()[0]
    n_groups = math.ceil((estimated_pieces or 1) / group_pieces)
    group_id = pmod(xxhash64("doc", "piece"), n_groups).cast("int")
    partitioned = pieces.withColumn("group", group_id).repartitionById(
        n_groups, "group"
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        "group", F.hash("doc", "piece"), "doc", "piece"
    )
    pack = partial(_pack_groups, capacity, shuffle_dtype, 2 * group_pieces)
    return map_columns(
        sorted_pieces.select("group", "doc.doc_id", "piece", "start", "length", "ids"),
        pack,
        _SEQUENCE_SCHEMA,
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    piece_token_ids = expr("substring(token_ids, 4 * offset + 1, 4 * length)")
    return sequences.select(inline("pieces"), "sequence_id", "token_ids").withColumn(
        "token_ids", piece_token_ids
    )


def find_best_packing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Try several item orders and return the sum-of-squares packing with the fewest bins, as item indices per bin."""

    def order_items(fraction: float) -> list[int]:
        return sorted(
            range(len(sizes)),
            key=lambda item: -sizes[item] if sizes[item] > fraction * capacity else 0,
        )

    return min(
        (
            pack_sum_of_squares(sizes, order_items(fraction), capacity)
            for fraction in _SORTED_FRACTIONS
        ),
        key=len,
    )


def pack_sum_of_squares(
    sizes: Sequence[int], order: Sequence[int], capacity: int
) -> list[list[int]]:
    """Assign each item to the bin that minimises the sum over gaps g of (number of open bins with g free)^2.

    Ties go to the tightest fit, with existing bins preferred over a new one.
    """
    bins: list[list[int]] = []
    open_bins: dict[int, list[list[int]]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a bin at each gap size. Empty and full bins do not count.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    for item in order:
        size = sizes[item]
        remaining = int((remove_cost[size:] + add_cost[: capacity + 1 - size]).argmin())
        if remaining + size == capacity:
            bins.append(target_bin := [])
        else:
            target_bin = open_bins[remaining + size].pop()
        target_bin.append(item)
        open_bins[remaining].append(target_bin)
        for gap in (remaining, remaining + size):
            if 0 < gap < capacity:
                n_bins = len(open_bins[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * n_bins if n_bins else np.inf
                ), 1 + 2 * n_bins
    return bins


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int,
    moved_as: np.dtype,
    batches: Batches,
) -> ColumnBatches:
    encoder = tokenizer.encoder()
    for batch in rebatch_by_text_size(batches, ENCODE_BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"].to_pylist(), end_id)
        rows = []
        for doc_index, doc_tokens in enumerate(
            np.split(token_ids.astype(moved_as), offsets[1:-1])
        ):
            ends = range(
                (len(doc_tokens) - 1) % capacity + 1, len(doc_tokens) + 1, capacity
            )
            for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
                rows.append(
                    (
                        doc_index,
                        piece_index,
                        start,
                        end - start,
                        doc_tokens[start:end].tobytes(),
                    )
                )
        doc_indices, *columns = zip(*rows)
        yield batch["doc"].take(list(doc_indices)), *columns


def _pack_groups(
    capacity: int, moved_as: np.dtype, pieces_at_once: int, batches: Batches
) -> ColumnBatches:
    for group_id, members in groupby(
        map(_Piece._make, iter_rows(batches)), attrgetter("group")
    ):
        sequence_ids = count(group_id << 32)
        # A heavily duplicated row can skew a group, so oversized groups are packed in several batches.
        while pieces := list(islice(members, pieces_at_once)):
            bins = find_best_packing([piece.length for piece in pieces], capacity)
            for chunk in chunk_by_size(bins, lambda _: 4 * capacity):
                yield zip(
                    *(
                        _build_sequence_row(
                            next(sequence_ids),
                            [pieces[item] for item in items],
                            moved_as,
                        )
                        for items in chunk
                    )
                )


def _build_sequence_row(
    sequence_id: int, pieces: list[_Piece], moved_as: np.dtype
) -> tuple:
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), moved_as).astype(
        "<u4"
    )
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    piece_metadata = [
        (piece.doc_id, piece.piece, piece.start, piece.length, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return sequence_id, len(token_ids), token_ids.tobytes(), piece_metadata
