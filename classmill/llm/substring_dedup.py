"""Deduplicate documents by removing exact and near-duplicate paragraphs and duplicate substrings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    first,
    get,
    length,
    lit,
    nvl2,
    sequence,
    size,
    struct,
    substring,
    transform,
)

from classmill.llm.components import connected_components
from classmill.llm.documents import (
    DOC_KEY_FIELD,
    total_span_length,
    to_keyed_texts,
    merge_spans,
)
from classmill.llm.minhash import LSHBanding, link_similar_paragraphs
from classmill.llm.storage import stored
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    lengths_to_offsets,
    ranges,
    rebatch_by_text_size,
)
from classmill.llm.words import NgramHasher, split_on_whitespace
from classmill.operators.joins import skew_join

_RUN_SCHEMA = f"{DOC_KEY_FIELD}, start int, end int, key bigint, check int"


@dataclass(frozen=True)
class DedupSettings:
    """Duplicate detection settings. Words are split on ASCII whitespace and compared after ASCII lowercasing.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs are near-duplicates if the Jaccard
    similarity of their ``shingle_words``-word shingle sets is at least ``similarity``. A pair exactly at that
    threshold is detected with probability ``recall``.

    Substrings that start mid-line or span short lines are not caught by paragraph matching. They count as
    duplicates in full if they have at least ``min_words`` words. Nothing shorter is ever removed.
    ``excerpt_words`` is the n-gram size used to search for these substrings and does not affect the results.
    """

    min_words: int = 50
    excerpt_words: int = 32
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.998

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.excerpt_words <= self.min_words:
            raise ValueError(
                "Sizes must satisfy 0 < shingle_words <= excerpt_words <= min_words"
            )


def remove_duplicate_spans(
    docs: DataFrame, repeats: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed`` spans and ``removed_bytes``.

    Null texts become empty strings, and texts without duplicates are unchanged. Rows with the same id and text
    count as one document, and each receives its result. See ``documents`` for how unusual ids, extra columns and
    empty tables are handled.
    """
    docs_with_spans = to_keyed_texts(docs).join(
        find_duplicate_spans(docs, repeats), "doc", "left"
    )
    return docs_with_spans.withColumn("removed", coalesce("spans", array())).select(
        "doc.doc_id",
        _remove_spans(col("text"), col("removed")).alias("text"),
        "removed",
        total_span_length(col("removed")).alias("removed_bytes"),
    )


def find_duplicate_spans(
    docs: DataFrame, repeats: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return each ``doc`` with duplicates and its ``spans``, as UTF-8 byte ranges up to the next retained word.

    Identical runs of words form a cluster, as does each connected component of near-duplicate paragraphs. The first
    occurrence in each cluster's first document is kept; all others are duplicates, even within that document. Runs
    are compared by a 96-bit hash of their words. Exact copies of a paragraph enter the similarity search only once.

    Winnowing finds duplicate substrings without emitting a row per word. Each window of ``min_words`` words selects
    its minimizer (the n-gram with the smallest hash) as its anchor, and all windows covering an anchor are compared
    as one run. This resolves the interior of a duplicate substring. Windows are compared individually only where
    runs with the same anchor differ.
    """
    schema = f"{_RUN_SCHEMA}, n_words int, buckets array<bigint>, anchor bigint, last_window int"
    units = stored(
        map_columns(
            to_keyed_texts(docs), partial(_extract_dedup_units, repeats), schema
        )
    )

    first_value_aggs = [first(name).alias(name) for name in ("n_words", "buckets")]
    paragraphs = (
        units.filter("buckets IS NOT NULL")
        .groupBy("key")
        .agg(count("*").alias("copies"), *first_value_aggs)
    )
    texts = map_columns(
        to_keyed_texts(docs).drop("doc"),
        partial(_extract_paragraph_texts, repeats),
        "key bigint, text binary",
    )
    edges = link_similar_paragraphs(
        stored(paragraphs), texts, repeats.similarity, repeats.shingle_words
    )
    components = connected_components(edges).toDF("key", "component")

    group_key = coalesce("anchor", "key").alias("group")
    group_stats = units.groupBy(group_key).agg(
        count("*").alias("count"), (F.min("key") != F.max("key")).alias("forks")
    )
    group_stats = group_stats.join(
        components.toDF("group", "component"), "group", "left"
    )
    candidate_groups = stored(group_stats.filter("count > 1 OR component IS NOT NULL"))
    runs = units.select("doc", "start", "end", "key", "check", "last_window", group_key)
    cluster_exprs = {
        "key": coalesce("component", "key"),
        "check": nvl2("component", lit(0), "check"),
    }
    runs = skew_join(
        runs, candidate_groups.drop("count"), ["group"], sizes=candidate_groups
    ).withColumns(cluster_exprs)
    runs = stored(runs.drop("group", "component"))

    windows = stored(_windows_at_forks(docs, runs.filter("forks"), repeats.min_words))
    return stored(
        merge_spans(
            _duplicate_occurrences(runs.select(windows.columns).unionByName(windows))
        )
    )


def _windows_at_forks(docs: DataFrame, runs: DataFrame, words: int) -> DataFrame:
    """Return the sliding windows in each run's first occurrence. Later occurrences are already full duplicates."""
    first_occurrences = runs.groupBy("key", "check").agg(
        F.min(struct("doc", "start", "last_window")).alias("first")
    )
    start_spans = merge_spans(
        first_occurrences.selectExpr(
            "first.doc", "first.start", "first.last_window + 1 AS end"
        )
    )
    return map_columns(
        to_keyed_texts(docs).join(start_spans, "doc"),
        partial(_extract_windows, words),
        _RUN_SCHEMA,
    )


def _duplicate_occurrences(runs: DataFrame) -> DataFrame:
    """Return all runs except the first occurrence in each cluster."""
    cluster_keys = ["key", "check"]
    position = struct("doc", "start")
    clusters = runs.groupBy(*cluster_keys).agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    duplicated = stored(clusters.filter("count > 1"))
    return skew_join(
        runs, duplicated.drop("count"), cluster_keys, sizes=duplicated
    ).filter(position != col("first"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_retained_segment(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], length(text))
        return substring(text, start + 1, end - start).cast("string")

    return array_join(
        transform(sequence(lit(0), size(spans)), get_retained_segment), ""
    )


class _LineIndex(NgramHasher):
    """Line-by-line index of the words in a batch of texts, with their byte offsets."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts)
        self.lines = self.data.split(b"\n")
        super().__init__([split_on_whitespace(line) for line in self.lines])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])

    @cached_property
    def word_starts(self) -> np.ndarray:
        """The byte offset of each word, followed by the length of the data."""
        byte_values = np.frombuffer(b" " + self.data, np.uint8)
        is_whitespace = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        return np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(self.data)
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return (
            np.searchsorted(self.text_starts, self.word_starts[:-1], side="right") - 1
        )

    def byte_of(self, words: np.ndarray) -> np.ndarray:
        """Convert word indices to byte offsets within their respective texts."""
        return self.word_starts[words] - self.text_starts[self.owners[words]]

    def describe(self, docs: pa.Array, starts: np.ndarray, ends: np.ndarray) -> tuple:
        """Return the document key, byte span and two hashes for each word range ``[starts, ends)``."""
        text_idx = self.owners[starts]
        prefix_sums = np.cumulative_sum(self.word_hashes, include_initial=True)
        byte_ends = (
            np.minimum(self.word_starts[ends], self.text_starts[text_idx + 1] - 1)
            - self.text_starts[text_idx]
        )
        key = self.hashes(starts, ends).view(np.int64)
        checksum = ((prefix_sums[ends] - prefix_sums[starts]) >> 32).astype(np.int32)
        return docs.take(text_idx), self.byte_of(starts), byte_ends, key, checksum


def _extract_dedup_units(repeats: DedupSettings, batches: Batches) -> ColumnBatches:
    """Yield paragraphs with their word counts and LSH buckets, and anchored runs with their last window's offset."""
    banding = LSHBanding.tuned(repeats.similarity, repeats.recall)
    for batch in rebatch_by_text_size(batches):
        lines = _LineIndex(batch["text"].to_pylist())
        starts, lengths, buckets = _bucket_paragraphs(lines, repeats, banding)
        yield *lines.describe(
            batch["doc"], starts, starts + lengths
        ), lengths, buckets, *[pa.nulls(len(starts))] * 2

        positions, anchors = _find_minimizers(lines, repeats)
        doc_starts, doc_ends = (
            np.searchsorted(lines.owners, lines.owners[positions], side)
            for side in ("left", "right")
        )
        starts = np.maximum(
            positions + repeats.excerpt_words - repeats.min_words, doc_starts
        )
        ends = np.minimum(positions + repeats.min_words, doc_ends)
        last_window = lines.byte_of(ends - repeats.min_words)
        yield *lines.describe(batch["doc"], starts, ends), *[
            pa.nulls(len(starts))
        ] * 2, anchors, last_window


def _extract_windows(words: int, batches: Batches) -> ColumnBatches:
    """Yield every window of ``words`` words that starts inside one of its text's ``spans``."""
    for batch in rebatch_by_text_size(batches):
        lines, spans = _LineIndex(batch["text"].to_pylist()), batch["spans"]
        text_offsets = np.repeat(
            lines.text_starts[:-1], spans.value_lengths().to_numpy()
        )
        low, high = (
            np.searchsorted(lines.word_starts, text_offsets + bound.to_numpy())
            for bound in spans.flatten().flatten()
        )
        starts = ranges(low, high - low)
        yield lines.describe(batch["doc"], starts, starts + words)


def _bucket_paragraphs(
    lines: _LineIndex, repeats: DedupSettings, banding: LSHBanding
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the starting word index, word count and LSH buckets of each paragraph."""
    paragraph_indices = np.flatnonzero(lines.lengths >= repeats.min_words)
    starts = lines.offsets[paragraph_indices]
    lengths = lines.lengths[paragraph_indices]
    n_shingles = lengths - repeats.shingle_words + 1
    keys = banding.buckets(
        lines.sliding(repeats.shingle_words)[ranges(starts, n_shingles)],
        lengths_to_offsets(n_shingles)[:-1],
    )
    return (
        starts,
        lengths,
        pa.ListArray.from_arrays(
            np.arange(len(paragraph_indices) + 1) * banding.bands, keys.ravel()
        ),
    )


def _find_minimizers(
    lines: _LineIndex, repeats: DedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every n-gram with the smallest hash in some window of a text."""
    hashes = lines.sliding(repeats.excerpt_words)
    ngrams_per_window = repeats.min_words - repeats.excerpt_words + 1
    min_hashes = _sliding_reduce(np.minimum, hashes, ngrams_per_window)
    text_idx = lines.owners
    min_hashes = min_hashes * (
        text_idx[: len(min_hashes)] == text_idx[repeats.min_words - 1 :]
    )
    is_minimizer = (
        hashes
        == _sliding_reduce(
            np.maximum, np.pad(min_hashes, ngrams_per_window - 1), ngrams_per_window
        )[: len(hashes)]
    )

    # All n-grams tie in a run of one repeated word. Keeping both ends and a few in between gives the same coverage.
    ties = 1 + np.flatnonzero(
        (hashes[1:-1] == hashes[:-2]) & (hashes[1:-1] == hashes[2:])
    )
    ties = ties[text_idx[ties - 1] == text_idx[ties + repeats.excerpt_words]]
    is_minimizer[
        ties[(ties - np.searchsorted(text_idx, text_idx[ties])) % ngrams_per_window > 0]
    ] = False
    return np.flatnonzero(is_minimizer), hashes[is_minimizer].view(np.int64)


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_paragraph_texts(repeats: DedupSettings, batches: Batches) -> ColumnBatches:
    for batch in rebatch_by_text_size(batches):
        lines = _LineIndex(batch["text"].to_pylist())
        paragraph_indices = np.flatnonzero(lines.lengths >= repeats.min_words)
        keys = lines.hashes(
            lines.offsets[paragraph_indices], lines.offsets[paragraph_indices + 1]
        )
        yield keys.view(np.int64), [lines.lines[index] for index in paragraph_indices]
