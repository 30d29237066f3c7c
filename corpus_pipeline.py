"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All stages but the last are
filters that preserve the columns and values of ``docs``. Null text is treated as empty, a null id is a valid id, and
empty input produces empty output. Every filter after the first also deduplicates rows with the same id and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classmill.llm.decontamination import find_contamination
from classmill.llm.documents import filter_kept_documents
from classmill.llm.exact_dedup import find_exact_duplicates
from classmill.llm.packing import pack_documents
from classmill.llm.quality import select_documents
from classmill.llm.queries import CLEAN, quality_model, standard_tokenizer
from classmill.llm.simhash import find_near_duplicates
from classmill.llm.storage import stored
from classmill.sources.datasets import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents rated more likely clean than junk or toxic by a classifier trained on the labels in ``sf_dir``."""
    return select_documents(docs, quality_model(spark, sf_dir), CLEAN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linking SimHashes within Hamming distance 2."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=3, max_distance=2)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_kept_documents(
        docs, contamination.withColumn("kept", ~contamination["contaminated"])
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 token ids, each listing the document chunks it contains."""
    return pack_documents(docs, standard_tokenizer())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
