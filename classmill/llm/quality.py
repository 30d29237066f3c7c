"""Document quality filtering with an ordinal regression model trained on hashed text features."""

from __future__ import annotations

import math
import operator
from functools import partial, reduce
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from classmill.llm.documents import to_keyed_texts, text_or_empty
from classmill.llm.ordinal import OrdinalModel, fit_ordinal
from classmill.llm.storage import stored
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    rebatch_by_text_size,
)
from classmill.llm.words import split_alphanumeric

_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, features array<bigint>, weights array<double>"
_FEATURE_BITS = 22
_STEM_BYTES = 5
_NON_PUNCTUATION_TO_SPACES = bytes(
    code if chr(code) in punctuation else 0x20 for code in range(256)
)
_CHARACTER_CLASSES = {
    "signs": punctuation.encode(),
    "capitals": ascii_uppercase.encode(),
    "digits": digits.encode(),
}
_RATIO_THRESHOLDS = (0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9)


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    max_features: int = 5_000_000,
    l1: float = 1.0,
) -> OrdinalModel | None:
    """Train a model on the text of ``docs`` using ``ratings`` with ``doc_id`` and a numeric ``grade`` (higher is better).

    Training uses a deterministic sample of at most ``max_ratings`` rated documents, or fewer if their total feature
    count exceeds ``max_features``. The fit runs in a single task; only the model is collected to the driver.

    Ratings with nulls or no matching document are dropped. Ratings are deduplicated, and a document with several
    grades contributes one example per grade. Returns None if no documents are rated.
    """
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    matched_ratings = valid_ratings.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        max_ratings
    )
    texts = to_keyed_texts(docs).join(
        broadcast(sample), col("doc.doc_id") == col("doc_id")
    )
    with_sample_key = texts.select(
        xxhash64("doc", "grade").alias("draw"), "grade", "text"
    )
    examples = stored(
        map_columns(
            with_sample_key,
            _extract_features,
            "draw bigint, grade double, features array<int>",
        )
    )

    feature_counts = (
        examples.select("draw", size("features").alias("size"))
        .distinct()
        .orderBy("draw")
        .limit(max_ratings)
    )
    feature_offset = F.sum("size").over(Window.orderBy("draw")) - col("size")
    selected_keys = feature_counts.withColumn("before", feature_offset).filter(
        col("before") < max_features
    )
    training_set = examples.join(
        broadcast(selected_keys), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    model_rows = map_columns(
        training_set.repartition(1).sortWithinPartitions("draw"),
        partial(_fit, l1),
        _MODEL_SCHEMA,
    ).collect()
    return OrdinalModel(*map(np.array, model_rows[0])) if model_rows else None


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_grade``, ``tail_probability`` = P(grade >= ``min_grade``), and ``kept``.

    ``kept`` is true when that probability is at least ``min_probability``. If ``model`` is None, all rows are kept
    with null predictions. Null text is treated as empty. Null ids and duplicate rows are graded like any other
    row, other columns are ignored, and empty input produces an empty result.
    """
    expected_grade = tail_prob = lit(None).cast("double")
    if model is not None:
        grade_increments = np.diff(model.grades, prepend=0).tolist()
        tail_probs = _tail_probabilities(model)
        expected_grade = reduce(
            Column.__add__,
            (increment * prob for increment, prob in zip(grade_increments, tail_probs)),
        )
        tail_prob = tail_probs[np.searchsorted(model.grades, min_grade)]
    is_kept = coalesce(tail_prob >= min_probability, lit(True))
    return docs.select(
        "doc_id",
        expected_grade.alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        is_kept.alias("kept"),
    )


def select_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, preserving all columns. Does not shuffle."""
    if model is None:
        return docs
    return docs.filter(
        _tail_probabilities(model)[np.searchsorted(model.grades, min_grade)]
        >= min_probability
    )


def text_features(text: bytes) -> np.ndarray:
    """Extract hashed features from the full text: words, stems, punctuation runs and style indicators.

    Features are binary and not normalised by length, so a toxic word has the same weight in long and short texts.
    Ratios are encoded as indicators such as "signs above 0.1", one for each threshold exceeded.
    """
    words = split_alphanumeric(text)
    unique_words = set(words)
    ratios = {
        name: 1 - len(text.translate(None, chars)) / len(text)
        for name, chars in _CHARACTER_CLASSES.items()
        if text
    }
    if words:
        ratios["repeats"] = 1 - len(unique_words) / len(words)
        ratios["stutter"] = sum(map(operator.eq, words, words[1:])) / len(words)
    indicators = [
        f"{name} above {threshold}"
        for name, ratio in ratios.items()
        for threshold in _RATIO_THRESHOLDS
        if ratio > threshold
    ]
    indicators += [
        f"words above {2**power}"
        for power in range(math.ceil(math.log2(len(words) or 1)))
    ]
    stems = {word[:_STEM_BYTES] for word in unique_words}
    feature_names = [
        *(unique_words | stems),
        *set(text.translate(_NON_PUNCTUATION_TO_SPACES).split()),
        *map(str.encode, indicators),
    ]
    hashes = np.sort(
        np.fromiter(map(xxh64_intdigest, feature_names), np.uint64, len(feature_names))
        >> (64 - _FEATURE_BITS)
    )
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1])).astype(np.int32)


def _extract_features(batches: Batches) -> ColumnBatches:
    for batch in rebatch_by_text_size(batches):
        yield batch["draw"], batch["grade"], [
            text_features(text) for text in batch["text"].to_pylist()
        ]


def _fit(l1: float, batches: Batches) -> ColumnBatches:
    if non_empty_batches := list(filter(len, batches)):
        sample = pa.concat_batches(non_empty_batches)
        feature_lists = sample["features"]
        grades = sample["grade"].to_numpy()
        model = fit_ordinal(
            feature_lists.flatten().to_numpy(),
            feature_lists.value_lengths().to_numpy(),
            grades,
            l1,
        )
        yield [model.grades], [model.thresholds], [model.features], [model.weights]


def _tail_probabilities(model: OrdinalModel) -> list[Column]:
    """Return a P(grade >= g) column for each model grade g, followed by a zero column for any higher grade."""

    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
            features = [text_features(text) for text in batch["text"].to_pylist()]
            scores.append(
                model.scores(
                    np.concatenate(features),
                    np.array([len(doc_features) for doc_features in features]),
                )
            )
        return pa.array(np.concatenate(scores))

    score = arrow_udf(score_texts, "double")(text_or_empty().cast("binary"))
    return [
        lit(1.0),
        *(1 / (1 + exp(threshold - score)) for threshold in model.thresholds.tolist()),
        lit(0.0),
    ]
