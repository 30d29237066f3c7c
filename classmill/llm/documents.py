"""Document semantics shared by all operators that take a DataFrame with an integer ``doc_id`` and a ``text``.

* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* A null ``doc_id`` is treated as a regular id and sorts last.
* Rows with the same id but different text are distinct documents, ordered by a hash of the text.
* Rows with the same id and text are duplicates of one document.
* Other columns are ignored, so their names do not matter. Empty input produces an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from classmill.functions.general import column
from classmill.llm.storage import stored
from classmill.runtime import broadcast_if_small

DOC_KEY_FIELD = "doc struct<unnamed: boolean, doc_id: bigint, variant: bigint>"
MAX_BROADCAST_KEYS = 250_000


def doc_key() -> Column:
    """Build ``doc``, the composite key that identifies and orders documents as described in the module docstring."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(text_or_empty())
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("variant"),
    ).alias("doc")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and the ``text`` as UTF-8 bytes."""
    return docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, df.columns)).alias("row")


def row_digest(row: Column) -> Column:
    """Hash a struct with fields of any type, for use as a tiebreaker when ordering rows."""
    return xxhash64(row.cast("string"))


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that are marked ``kept`` in ``keep_flags`` (one row per ``doc``).

    Duplicate rows of a document are reduced to one. Texts are shuffled at most once, and only if there are duplicate
    rows or too many dropped keys to broadcast.
    """
    keep_flags = stored(keep_flags.select("doc", "kept"))
    dropped_keys = broadcast_if_small(
        keep_flags.filter("NOT kept").select("doc.*"), MAX_BROADCAST_KEYS
    )
    rows = docs.select(doc_key(), row_struct(docs)).select("doc.*", "row")
    key_cols = dropped_keys.columns
    rows = rows.fillna({"doc_id": 0}).join(
        dropped_keys.fillna({"doc_id": 0}), key_cols, "left_anti"
    )
    if docs.count() > keep_flags.count():
        row_num = row_number().over(
            Window.partitionBy(*key_cols).orderBy(
                row_digest(col("row").dropFields("text"))
            )
        )
        rows = rows.withColumn("place", row_num).filter("place = 1")
    return rows.select("row.*")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into one sorted ``spans`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_starts = spans.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    merged_start = F.max("opening").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        with_starts.withColumn("start", merged_start)
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
    )
    return merged.groupBy("doc").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans in an array."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
