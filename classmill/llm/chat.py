"""Format conversations as prefix trees for training, so that shared leading turns are computed only once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from classmill.functions.batches import chunk_by_size
from classmill.llm.chat_template import TURN_END, escape, parse, turn_start, unescape
from classmill.llm.documents import MAX_BROADCAST_KEYS, text_or_empty
from classmill.llm.storage import stored
from classmill.llm.tasks import Batches, ColumnBatches, map_columns, ranges, iter_rows
from classmill.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, SharedTokenizer
from classmill.operators.ordering import running_totals
from classmill.runtime import broadcast_if_small

_SEQUENCE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "turns array<struct<start: int, end: int, parent: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_turn: int>>"
)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    trained_role: str = "assistant",
    max_tokens: int = 16_384,
    task_bytes: int = 2**16,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one token sequence per prefix tree.

    Conversations with the same leading turns share those nodes. Each tree is serialized depth-first:

    * ``token_ids``: the tokens of each node, emitted once and formatted with ``chat_template``.
    * ``position_ids``: each token's position within its conversation.
    * ``loss_weights``: for ``trained_role`` text, the number of conversations that share it; otherwise 0.
    * ``turns``: each node's ``start``, ``end`` and ``parent``, and the spans of its ``ancestors``. A token attends to
      those spans and causally to its own node, which is exactly what it would see in its conversation alone.
    * ``conversations``: each ``conv_id`` and the node index of its ``last_turn``.

    A tree that exceeds ``max_tokens``, or ``task_bytes`` of text, is split into further sequences that repeat the
    shared prefix, so even a prefix shared by a third of all conversations is spread over many tasks. A single
    conversation is one example and is never split, regardless of length.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows become repeated turns. A null ``conv_id`` is treated as a regular id. Other columns are ignored,
    and empty input produces no sequences.
    """
    rows = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        struct(col("turn").isNull().alias("unnumbered"), "turn").alias("place"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = sort_array(
        collect_list(struct("place", "role", xxhash64("role", "text").alias("step")))
    )
    size = F.sum(octet_length("role") + octet_length("text") + len(TURN_END))
    paths = rows.groupBy("conversation").agg(
        sorted_turns["step"].alias("path"), size.alias("size")
    )

    # Sorting by path puts the conversations of each tree in depth-first order.
    with_root = paths.withColumn("root", col("path")[0])
    with_totals = running_totals(
        with_root, ["root"], [col("path"), col("conversation")], ["size"]
    )
    split_index = floor((col("running_size") - col("size")) / task_bytes)
    with_shared_root = with_totals.filter("total_size > size")
    branches = stored(
        with_shared_root.select(
            "conversation",
            "running_size",
            xxhash64("root", split_index).alias("branch"),
        )
    )

    # A conversation with a unique first turn is its own tree, so it is partitioned by id and needs no lookup entry.
    joined = rows.join(
        broadcast_if_small(branches, MAX_BROADCAST_KEYS), "conversation", "left"
    )
    partitioned = joined.withColumn(
        "branch", coalesce("branch", xxhash64("conversation"))
    ).repartition("branch")
    sorted_rows = partitioned.sortWithinPartitions(
        "branch", "running_size", "conversation", "place", "role", "text"
    )
    tokenizer = SharedTokenizer(turns.sparkSession, tokenizer_path, plain_specials=True)
    build_trees = partial(_build_trees, tokenizer, trained_role, max_tokens)
    return map_columns(
        sorted_rows.select("branch", "conversation.conv_id", "role", "text"),
        build_trees,
        _SEQUENCE_SCHEMA,
    )


def read_conversations(sequences: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the tokens that each conversation's last token attends to, to audit what a model would be trained on.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` (role and text), and ``loss_text``, the text with a
    nonzero loss weight.
    """
    decode_trees = partial(
        _decode_trees, SharedTokenizer(sequences.sparkSession, tokenizer_path)
    )
    schema = "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    return map_columns(
        sequences.select("token_ids", "loss_weights", "turns", "conversations"),
        decode_trees,
        schema,
    )


class _Turn(NamedTuple):
    content: tuple[str, str]
    ids: np.ndarray
    trained: range


@dataclass
class _Node:
    turn: _Turn
    parent: int | None
    ancestors: list[tuple[int, int]]
    start: int
    end: int
    uses: int = 0

    def visible(self) -> list[tuple[int, int]]:
        """Return the token spans of this node and its ancestors, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _PrefixTree:
    """A prefix tree of turns. Conversations are added in depth-first order, so only the latest path can be shared."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.path: list[int] = []
        self.conversations: list[tuple[int | None, int]] = []
        self.size = 0

    def size_with(self, turns: list[_Turn]) -> int:
        return self.size + sum(len(turn.ids) for turn in turns[self._shared(turns) :])

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self.path[self._shared(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            ancestors = [] if parent is None else self.nodes[parent].visible()
            self.path.append(len(self.nodes))
            self.nodes.append(
                _Node(turn, parent, ancestors, self.size, self.size + len(turn.ids))
            )
            self.size += len(turn.ids)
        for index in self.path:
            self.nodes[index].uses += 1
        self.conversations.append((conv_id, self.path[-1]))

    def as_row(self) -> tuple:
        ids, positions, weights = np.zeros((3, self.size), np.int32)
        for node in self.nodes:
            span = slice(node.start, node.end)
            ids[span] = node.turn.ids
            positions[span] = sum(
                end - start for start, end in node.ancestors
            ) + np.arange(len(node.turn.ids))
            weights[span][node.turn.trained.start : node.turn.trained.stop] = node.uses
        turns = [
            (node.start, node.end, node.parent, node.ancestors) for node in self.nodes
        ]
        return ids, positions, weights, turns, self.conversations

    def _shared(self, turns: list[_Turn]) -> int:
        matches = [
            self.nodes[index].turn.content == turn.content
            for index, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)


def _build_trees(
    tokenizer: SharedTokenizer, trained_role: str, max_tokens: int, batches: Batches
) -> ColumnBatches:
    conversations = _tokenize_conversations(tokenizer.encoder(), trained_role, batches)
    for chunk in chunk_by_size(
        _group_into_trees(conversations, max_tokens), lambda tree: 12 * tree.size
    ):
        yield zip(*(tree.as_row() for tree in chunk))


def _tokenize_conversations(
    encoder: Encoder, trained_role: str, batches: Batches
) -> Iterator[tuple[int, int | None, list[_Turn]]]:
    """Yield each conversation's branch, id and turns. Markers and text are encoded separately so no token spans both."""
    grouped = (
        (key, [row[2:] for row in rows])
        for key, rows in groupby(iter_rows(batches), itemgetter(0, 1))
    )
    for chunk in chunk_by_size(
        grouped,
        lambda entry: sum(len(text) for _, text in entry[1]),
        ENCODE_BATCH_BYTES,
    ):
        contents = [content for _, messages in chunk for content in messages]
        parts = [
            part.encode()
            for role, text in contents
            for part in (turn_start(role), escape(text), TURN_END)
        ]
        ids, offsets = encoder.encode(parts)
        boundaries = zip(*(offsets[i::3].tolist() for i in range(4)))
        turns = (
            _Turn(
                content,
                ids[start:end],
                (
                    range(text_start - start, text_end - start)
                    if content[0] == trained_role
                    else range(0)
                ),
            )
            for content, (start, text_start, text_end, end) in zip(contents, boundaries)
        )
        for (branch, conv_id), messages in chunk:
            yield branch, conv_id, list(islice(turns, len(messages)))


def _group_into_trees(
    conversations: Iterator[tuple[int, int | None, list[_Turn]]], max_tokens: int
) -> Iterator[_PrefixTree]:
    for _, branch_conversations in groupby(conversations, itemgetter(0)):
        tree = _PrefixTree()
        for _, conv_id, turns in branch_conversations:
            if tree.size and tree.size_with(turns) > max(max_tokens, tree.size):
                yield tree
                tree = _PrefixTree()
            tree.add(conv_id, turns)
        yield tree


def _decode_trees(shared: SharedTokenizer, batches: Batches) -> ColumnBatches:
    tokenizer = shared.encoder().tokenizer

    def decode(ids: np.ndarray) -> str:
        return tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def iter_conversations() -> Iterator[tuple]:
        for ids, weights, turns, conversations in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids = ids.values.to_numpy()
            weights = weights.values.to_numpy()
            turns = turns.as_py()
            for conv in conversations.as_py():
                last_turn = turns[conv["last_turn"]]
                starts, ends = np.array(
                    [
                        (span["start"], span["end"])
                        for span in [*last_turn["ancestors"], last_turn]
                    ]
                ).T
                attended = ranges(starts, ends - starts)
                formatted = decode(ids[attended])
                yield conv["conv_id"], formatted, parse(formatted), unescape(
                    decode(ids[attended[weights[attended] > 0]])
                )

    for chunk in chunk_by_size(iter_conversations(), lambda row: 3 * len(row[1])):
        yield zip(*chunk)
