"""Decision tree model that scores rows by traversing per-level literal arrays of nodes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, when

from classmill.functions.general import (
    all_not_null,
    column,
    with_columns_evaluated_once,
    array_literal,
)
from classmill.functions.predictions import predicted_label
from classmill.operators.features import FeatureRoles

_LEVEL_TYPE = (
    "array<struct<node: int, probability: double, number: int, threshold: double, text: int, category: string, "
    "first_child: int>>"
)


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None, with its training label counts. Node 1 is the root.

    Node ``n`` sends a row to ``2n`` if the feature equals the category or is at most the threshold, else to ``2n + 1``.
    """

    node: int
    feature: str | None
    category: str | None
    threshold: float | None
    negatives: int
    positives: int

    @property
    def depth(self) -> int:
        return self.node.bit_length() - 1

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def probability(self) -> float:
        return self.positives / self.rows if self.rows else 0.0


@dataclass(frozen=True)
class TreeModel:
    """A binary decision tree over raw columns. Unseen categories go to the right child, so no encoder is needed."""

    kind: ClassVar[str] = "tree"

    roles: FeatureRoles
    nodes: tuple[Node, ...]

    @property
    def leaves(self) -> list[Node]:
        return [node for node in self.nodes if node.feature is None]

    @property
    def depth(self) -> int:
        return max(node.depth for node in self.nodes)

    @property
    def train_gini(self) -> float | None:
        """The mean Gini impurity of the leaves, weighted by training row count."""
        row_count = sum(leaf.rows for leaf in self.leaves)
        return (
            sum(2 * leaf.negatives * leaf.probability for leaf in self.leaves)
            / row_count
            if row_count
            else None
        )

    def cut(self, max_depth: int) -> TreeModel:
        """Prune the tree to ``max_depth``. Splits are greedy, so this is equivalent to training with that limit."""
        upper_nodes = [node for node in self.nodes if node.depth < max_depth]
        new_leaves = [
            node._replace(feature=None, category=None, threshold=None)
            for node in self._nodes_at(max_depth)
        ]
        return TreeModel(self.roles, (*upper_nodes, *new_leaves))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``leaf``, ``probability`` and ``prediction``; all are null for rows with a null feature.

        Each level is a single lookup, so the generated code grows with tree depth rather than node count.
        """
        numeric_values = array(
            *[column(name).cast("double") for name in self.roles.numbers]
        ).cast("array<double>")
        categorical_values = array(*map(column, self.roles.text)).cast("array<string>")
        root = when(all_not_null(self.roles.columns), self._level(0)[0])
        traversal_df = df.withColumns(
            {"_numbers": numeric_values, "_texts": categorical_values, "_at": root}
        )

        goes_left = "coalesce(get(_numbers, _at.number) <= _at.threshold, get(_texts, _at.text) = _at.category)"
        child_index = expr(f"_at.first_child + if({goes_left}, 0, 1)")
        for depth in range(1, self.depth + 1):
            traversal_df = traversal_df.withColumn(
                "_at", coalesce(get(self._level(depth), child_index), "_at")
            )
        probability = col("_at.probability")
        outputs = {
            "leaf": col("_at.node"),
            "probability": probability,
            "prediction": predicted_label(probability),
        }
        return with_columns_evaluated_once(traversal_df, outputs).drop(
            "_numbers", "_texts", "_at"
        )

    def _nodes_at(self, depth: int) -> list[Node]:
        return sorted(
            (node for node in self.nodes if node.depth == depth),
            key=lambda node: node.node,
        )

    def _level(self, depth: int) -> Column:
        """Build a literal array of the nodes at ``depth``, each with its feature index and next-level child index."""
        child_indices = {
            node.node: index for index, node in enumerate(self._nodes_at(depth + 1))
        }
        numeric_indices = {name: index for index, name in enumerate(self.roles.numbers)}
        categorical_indices = {
            name: index for index, name in enumerate(self.roles.text)
        }
        level = [
            {
                "node": node.node,
                "probability": node.probability,
                "number": numeric_indices.get(node.feature),
                "threshold": node.threshold,
                "text": categorical_indices.get(node.feature),
                "category": node.category,
                "first_child": child_indices.get(2 * node.node),
            }
            for node in self._nodes_at(depth)
        ]
        return array_literal(level, _LEVEL_TYPE)

    def to_record(self) -> dict[str, Any]:
        return {"nodes": [node._asdict() for node in self.nodes]}

    @classmethod
    def from_record(cls, record: Mapping[str, Any], roles: FeatureRoles) -> TreeModel:
        return cls(roles, tuple(Node(**node) for node in record["nodes"]))
