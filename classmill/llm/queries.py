"""Audit queries that run each corpus operator on its standard table with production settings.

Every query is a function of ``(spark, data_dir)``. Long outputs are reported as lengths and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from classmill.llm.chat import format_conversations, read_conversations
from classmill.llm.decontamination import find_contamination
from classmill.llm.documents import doc_key, text_or_empty
from classmill.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from classmill.llm.ordinal import OrdinalModel
from classmill.llm.packing import pack_documents, unpack_sequences
from classmill.llm.quality import grade_documents, train_quality_model
from classmill.llm.sharding import assign_shards, shard_for_key
from classmill.llm.simhash import find_near_duplicates
from classmill.llm.substring_dedup import remove_duplicate_spans
from classmill.llm.token_files import read_token_files, write_token_files
from classmill.llm.url_filter import Rule, filter_urls, junk_label
from classmill.runtime import new_scratch_uri, ensure_parallelism
from classmill.sources.datasets import read_table

SHARDS = 8
TOXIC, JUNK, CLEAN = range(3)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def standard_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group, linked at Hamming distance <= 2."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint")).drop(
        "doc"
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, then decode the tokens and report lengths and digests per conversation."""
    decoded = read_conversations(
        format_conversations(turns, standard_tokenizer()), standard_tokenizer()
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return decoded.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with identical text after whitespace normalisation."""
    docs = _read_documents(spark, data_dir)
    digests = docs.select(
        doc_key(), sha2(normalize_whitespace(text_or_empty()), 256).alias("text_sha256")
    ).distinct()
    return (
        find_exact_duplicates(docs)
        .join(digests, "doc")
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW copies AS (PARTITION BY spaced)
"""


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages of 50 words or more from the documents, keeping the first occurrence."""
    return remove_duplicate_spans(_read_documents(spark, data_dir))


def token_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files with end id 2, then read back each one's offset, token count and checksum."""
    output_dir = new_scratch_uri(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        standard_tokenizer(),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after resharding to nine."""
    text = text_or_empty().cast("binary")
    audit_columns = (length(text).cast("bigint") + 1).alias("size"), crc32(text).alias(
        "text_crc32"
    )
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", *audit_columns),
        "doc_id",
        SHARDS,
    )
    shard_after_resize = shard_for_key(col("doc_id"), SHARDS + 1).alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the sequence and offset of each piece."""
    sequences = pack_documents(_read_documents(spark, data_dir), standard_tokenizer())
    return unpack_sequences(sequences).select(
        "doc_id", "piece", "start", "length", _ids_crc32(), "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to the junk rate of its URL template."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return filter_urls(pages.withColumn("bad", junk_label(col("html"))), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which benchmark items match."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_columns = size("item_ids").cast("bigint").alias("n_items"), sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, text_number, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM (SELECT *, row_number() OVER () AS text_number FROM texts)
), runs AS (
    SELECT is_item, id, place, total, word,
           list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), hits AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM runs AS doc JOIN runs AS item ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
    WHERE NOT doc.is_item AND item.is_item AND (len(item.run) = 10 OR item.place = 1)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS names
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(names, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the quality filter."""
    return grade_documents(
        _read_documents(spark, data_dir), quality_model(spark, data_dir), CLEAN
    )


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel | None:
    """Train a quality model on the labelled documents in ``data_dir``, with grades ordered toxic < junk < clean.

    Each additional toxic word lowers the score, so toxic must be the lowest grade, whose score has no lower bound.
    As the middle grade, many toxic words would have to weigh less than junk, leaving each with a near-zero weight.
    """
    grade = when(col("toxic") == 1, TOXIC).when(col("quality") == 0, JUNK)
    grade = grade.when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), ratings)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")
