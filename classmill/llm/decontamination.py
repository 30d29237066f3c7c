"""Detect benchmark contamination in documents using a set similarity join with prefix filtering."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
)

from classmill.llm.documents import (
    DOC_KEY_FIELD,
    total_span_length,
    to_keyed_texts,
    merge_spans,
    text_or_empty,
)
from classmill.llm.storage import stored
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    lengths_to_offsets,
    ranges,
    rebatch_by_text_size,
)
from classmill.llm.words import NgramHasher, split_alphanumeric
from classmill.operators.joins import skew_join

_BITMAP_BITS_PER_SHINGLE = 1024
_MAX_SIEVE_BITS = 2**27


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Find the word spans in each document that match a window of a ``benchmark`` item.

    Items have ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. A window is any ``window_words`` consecutive words of an item (or the whole item, if shorter),
    represented as a set of positional shingles. It matches a document span of the same length that contains at least
    the fraction ``containment`` of that set: 1.0 requires identical words, and lower values allow substitutions.

    Returns one row per document: ``doc``, ``doc_id``, ``n_words``, ``hits`` (spans of word offsets), ``n_hit`` (the
    number of words in them), sorted ``item_ids`` and ``contaminated``. Null texts have no words. Items with a null id
    still match but are not listed, and duplicate items count once. See ``documents`` for the handling of null or
    non-unique document ids, duplicate rows, extra columns and empty input.

    If a match may miss at most k shingles, it must contain one of any k + 1, which form the window's prefix. The
    first scan counts benchmark shingles across all documents so that the prefix can use the rarest. The second finds
    their positions, which are joined to the windows, filtered by length and position, and verified word by word.
    """
    shingle_words = min(shingle_words, window_words)
    items = benchmark.select("item_id", text_or_empty().cast("binary").alias("text"))
    schema = f"item_id {items.dtypes[0][1]}, window string, width int, size int, shingles array<bigint>"
    windows = stored(
        map_columns(
            items, partial(_extract_windows, window_words, shingle_words), schema
        )
    )
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]

    prefixes = stored(
        _select_prefix_shingles(
            windows.drop("item_id").distinct(), to_keyed_texts(docs), sizes, containment
        )
    )
    probe = partial(
        _probe_documents, _build_bitmap_filter(prefixes), sizes, window_words
    )
    schema = f"{DOC_KEY_FIELD}, n_words bigint, shingle bigint, position bigint, lead int, context string"
    scanned = stored(map_columns(to_keyed_texts(docs), probe, schema))
    matches = stored(
        _verified(
            skew_join(scanned.filter("shingle IS NOT NULL"), prefixes, ["shingle"])
        )
    )

    matched_items = skew_join(
        matches.select("doc", "window").distinct(),
        windows.select("window", "item_id"),
        ["window"],
    )
    item_ids = matched_items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = (
        scanned.filter("shingle IS NULL")
        .groupBy("doc")
        .agg(first("n_words").alias("n_words"))
    )
    joined = word_counts.join(merge_spans(matches), "doc", "left").join(
        item_ids, "doc", "left"
    )
    hits = coalesce("spans", array())
    return joined.select(
        "doc",
        "doc.doc_id",
        "n_words",
        hits.alias("hits"),
        total_span_length(hits).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("spans").isNotNull().alias("contaminated"),
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, sizes: list[int], containment: float
) -> DataFrame:
    """Return each window's prefix as rows of ``shingle``, ``offset`` and the number of matching shingles ``needed``."""
    window_shingles = windows.withColumn("total", F.size("shingles")).select(
        "window",
        "width",
        "size",
        "total",
        greatest(ceil(F.round(col("total") * containment, 9)), lit(1)).alias("needed"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    count_shingles = partial(
        _count_shingles, _build_bitmap_filter(window_shingles), sizes
    )
    counts = map_columns(
        texts.select("text"), count_shingles, "shingle bigint, uses bigint"
    )
    with_counts = skew_join(
        window_shingles,
        counts.groupBy("shingle").agg(F.sum("uses").alias("uses")),
        ["shingle"],
        "left",
    )
    rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("uses"), "shingle", "offset"
        )
    )
    return (
        with_counts.withColumn("rarity", rank)
        .filter("rarity <= total - needed + 1")
        .drop("uses", "rarity")
    )


def _verified(candidates: DataFrame) -> DataFrame:
    """Align each candidate window on its shingle and return ``doc``, ``window``, ``start`` and ``end`` of the matches."""
    start = col("position") - col("offset")
    in_bounds = (col("n_words") >= col("width")) & start.between(
        0, col("n_words") - col("width")
    )
    aligned = candidates.filter(in_bounds).withColumns(
        {"around": split("context", " "), "own": split("window", " ")}
    )

    def shingle_matches(window_pos: Column) -> Column:
        context_pos = greatest(col("lead") - col("offset"), lit(0)) + window_pos
        return F.slice("own", window_pos, "size") == F.slice(
            "around", context_pos, "size"
        )

    match_count = F.size(F.filter(sequence(lit(1), "total"), shingle_matches))
    span = start.alias("start"), (start + col("width")).alias("end")
    return aligned.filter(match_count >= col("needed")).select("doc", "window", *span)


def _build_bitmap_filter(table: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a bitmap filter on ``shingle``, with no false negatives and few false positives.

    The bitmap is capped at 16 MB for any benchmark. It discards nearly all document shingles before they become rows.
    """
    num_bits = min(
        _MAX_SIEVE_BITS, _BITMAP_BITS_PER_SHINGLE << table.count().bit_length()
    )
    bit_indices = table.select(pmod("shingle", num_bits).cast("int").alias("bit"))
    bitmasks = (
        bit_indices.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return table.sparkSession.sparkContext.broadcast(bitmap)


def _filter_shingles(
    hasher: NgramHasher, size: int, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start offset and text index of each shingle that passes the filter and lies within one text."""
    hashes = hasher.sliding(size).view(np.int64)
    starts = np.flatnonzero(
        bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1
    )
    text_indices = hasher.text_at(starts)
    in_bounds = starts + size <= hasher.offsets[text_indices + 1]
    return hashes[starts[in_bounds]], starts[in_bounds], text_indices[in_bounds]


def _build_ngram_hasher(batch: pa.RecordBatch) -> NgramHasher:
    return NgramHasher([split_alphanumeric(text) for text in batch["text"].to_pylist()])


def _extract_phrases(
    hasher: NgramHasher, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    spans = zip(starts.tolist(), ends.tolist())
    return [
        b" ".join(hasher.words[start:end]).decode(errors="replace")
        for start, end in spans
    ]


def _extract_windows(
    window_words: int, shingle_words: int, batches: Batches
) -> ColumnBatches:
    for batch in rebatch_by_text_size(batches):
        hasher = _build_ngram_hasher(batch)
        window_counts = np.where(
            hasher.lengths > 0, np.maximum(hasher.lengths - window_words, 0) + 1, 0
        )
        starts = ranges(hasher.offsets[:-1], window_counts)
        item_indices = np.repeat(np.arange(len(batch)), window_counts)
        widths = np.minimum(hasher.lengths[item_indices], window_words)
        sizes = np.minimum(widths, shingle_words)
        shingle_counts = widths - sizes + 1
        shingle_starts = ranges(starts, shingle_counts)
        hashes = hasher.hashes(
            shingle_starts, shingle_starts + np.repeat(sizes, shingle_counts)
        ).view(np.int64)
        shingles = pa.ListArray.from_arrays(lengths_to_offsets(shingle_counts), hashes)
        yield batch["item_id"].take(item_indices), _extract_phrases(
            hasher, starts, starts + widths
        ), widths, sizes, shingles


def _count_shingles(
    sieve: Broadcast[np.ndarray], sizes: list[int], batches: Batches
) -> ColumnBatches:
    for hasher in map(_build_ngram_hasher, rebatch_by_text_size(batches)):
        for size in sizes:
            yield np.unique(
                _filter_shingles(hasher, size, sieve.value)[0], return_counts=True
            )


def _probe_documents(
    sieve: Broadcast[np.ndarray], sizes: list[int], window_words: int, batches: Batches
) -> ColumnBatches:
    """Emit one row per document, plus one per candidate shingle with enough context to verify any window over it."""
    for batch in rebatch_by_text_size(batches):
        hasher = _build_ngram_hasher(batch)
        yield batch["doc"], hasher.lengths, *[pa.nulls(len(batch))] * 4
        for size in sizes:
            hashes, starts, doc_indices = _filter_shingles(hasher, size, sieve.value)
            positions = starts - hasher.offsets[doc_indices]
            lookbacks = np.minimum(positions, window_words - size)
            contexts = _extract_phrases(
                hasher,
                starts - lookbacks,
                np.minimum(starts + window_words, hasher.offsets[doc_indices + 1]),
            )
            yield batch["doc"].take(doc_indices), hasher.lengths[
                doc_indices
            ], hashes, positions, lookbacks, contexts
