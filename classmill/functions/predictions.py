"""Column expressions for deriving class labels and losses from predicted probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    array_size,
    exp,
    get,
    greatest,
    lit,
    log,
    nanvl,
    nullif,
    when,
)

from classmill.functions.general import array_literal

# Decision threshold: probabilities above this value predict label 1.
THRESHOLD = 0.5

# Probabilities are clipped to this minimum so that the loss stays finite for confident misclassifications.
PROBABILITY_FLOOR = 1e-7


def is_probability(value: Column) -> Column:
    """Check whether a value is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return value.between(0.0, 1.0)


def predicted_label(probability: Column) -> Column:
    """Return 1 above the decision threshold, 0 at or below it, and null for an invalid probability."""
    return when(is_probability(probability), (probability > THRESHOLD).cast("int"))


def is_valid_class(label: Column, num_classes: int) -> Column:
    """Check whether a label is a class index in ``[0, num_classes)``."""
    return label.between(0, num_classes - 1)


def is_distribution(probabilities: Column, num_classes: int) -> Column:
    """Check whether an array contains one valid probability per class."""
    # For an absent value, array_contains returns false, or null if the array contains a null.
    no_nulls = ~array_contains(probabilities, lit(-1.0).cast("float"))
    in_range = (array_min(probabilities) >= 0) & (array_max(probabilities) <= 1)
    return (array_size(probabilities) == num_classes) & in_range & no_nulls


def top_class(probabilities: Column) -> Column:
    """Return the zero-based argmax of the probabilities, breaking ties by lowest index."""
    return array_position(probabilities, array_max(probabilities)).cast("int") - 1


def class_name(label: Column, classes: Sequence[str]) -> Column:
    """Map a class index to its name, or null if it is out of range."""
    return get(array_literal(list(classes), "array<string>"), label)


def class_index(name: Column, classes: Sequence[str]) -> Column:
    """Map a class name to its index, or null if there is no exact match."""
    return nullif(
        array_position(array_literal(list(classes), "array<string>"), name).cast("int")
        - 1,
        lit(-1),
    )


def one_hot(label: Column, num_classes: int, element_type: str = "float") -> Column:
    """One-hot encode a label, returning null if it is not a valid class index."""
    identity = [
        [int(row == col) for col in range(num_classes)] for row in range(num_classes)
    ]
    return get(array_literal(identity, f"array<array<{element_type}>>"), label)


def log_loss(true_class_probability: Column) -> Column:
    """Compute the per-row cross-entropy loss."""
    return -log(greatest(true_class_probability.cast("double"), lit(PROBABILITY_FLOOR)))


def sigmoid(margin: Column) -> Column:
    """Convert a logistic margin to the probability of label 1."""
    return 1.0 / (1.0 + exp(-margin))


def margin_label(margin: Column) -> Column:
    """Return 1 for a positive margin, null for a null margin, and 0 otherwise (including NaN)."""
    return (nanvl(margin, lit(0.0)) > 0).cast("int")
