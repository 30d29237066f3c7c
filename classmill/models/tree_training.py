"""Aggregation-based decision tree training, with one Spark job per tree level.

Spark ML's trees store a dense vector per row, which is infeasible for high-cardinality categorical features. This
module instead aggregates label counts by node, feature and value at each level, so each category takes one row
regardless of cardinality, and only the best split per node is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lead, struct

from classmill.functions.general import column, map_lookup, quoted
from classmill.models.tree import Node, TreeModel
from classmill.operators.features import FeatureRoles
from classmill.runtime import checkpoint, ensure_parallelism

# Candidate thresholds per numeric feature. Zero-inflated features need many bins to get any thresholds in the tail.
TREE_BINS = 256


def train_tree(train: DataFrame, roles: FeatureRoles, max_depth: int = 3) -> TreeModel:
    """Train a greedy decision tree on Gini impurity, using numeric threshold and one-vs-rest categorical splits.

    Rows must have a ``label`` of 0 or 1 and no null features. Ties are broken by feature order, then by value.
    """
    binned_df = checkpoint(
        _with_bins(
            ensure_parallelism(train.select(*map(column, roles.columns), "label")),
            roles,
        )
    )
    row_count, positive_count = binned_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    nodes = {1: _make_leaf(1, row_count, positive_count)}
    for depth in range(max_depth):
        impure_leaves = [
            node
            for node in nodes.values()
            if node.depth == depth and node.negatives and node.positives
        ]
        if not impure_leaves:
            break
        scored_df = (
            TreeModel(roles, tuple(nodes.values()))
            .score(binned_df)
            .filter(col("leaf") >= 2**depth)
        )
        for split in _find_best_splits(scored_df, roles, impure_leaves).collect():
            node = nodes[split.leaf]
            feature = roles.columns[split.feature]
            left_id = 2 * node.node
            right_id = 2 * node.node + 1
            nodes[node.node] = node._replace(
                feature=feature, category=split.category, threshold=split.threshold
            )
            nodes[left_id] = _make_leaf(left_id, split.rows, split.positives)
            nodes[right_id] = _make_leaf(
                right_id, node.rows - split.rows, node.positives - split.positives
            )
    return TreeModel(roles, tuple(sorted(nodes.values())))


def _make_leaf(node_id: int, row_count: int, positive_count: int) -> Node:
    return Node(node_id, None, None, None, row_count - positive_count, positive_count)


def _with_bins(train: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Add a ``_bin_<feature index>`` column with the quantile bin of each numeric feature."""
    if not roles.numbers:
        return train
    cast_df = train.withColumns(
        {name: column(name).cast("double") for name in roles.numbers}
    )
    quantiles = cast_df.approxQuantile(
        roles.numbers, [step / TREE_BINS for step in range(1, TREE_BINS + 1)], 1e-4
    )
    bin_edges = [
        sorted({-math.inf, *(col_quantiles or [0.0]), math.inf})
        for col_quantiles in quantiles
    ]
    bin_cols = [f"_bin_{roles.columns.index(name)}" for name in roles.numbers]
    return Bucketizer(
        splitsArray=bin_edges, inputCols=list(roles.numbers), outputCols=bin_cols
    ).transform(cast_df)


def _find_best_splits(
    scored_df: DataFrame, roles: FeatureRoles, leaves: Sequence[Node]
) -> DataFrame:
    """Return the best impurity-reducing split per ``leaf``, with the left child's ``rows`` and ``positives``."""
    feature_structs = [
        (
            f"named_struct('feature', {index}, 'category', {quoted(name)}, 'bin', 0D, 'value', double(NULL))"
            if name in roles.text
            else f"named_struct('feature', {index}, 'category', string(NULL), 'bin', _bin_{index}, 'value', {quoted(name)})"
        )
        for index, name in enumerate(roles.columns)
    ]
    unpivoted_df = scored_df.selectExpr(
        "leaf", "label", f"inline(array({', '.join(feature_structs)}))"
    )
    counts_df = unpivoted_df.groupBy("leaf", "feature", "category", "bin").agg(
        count("*").alias("rows"),
        count_if(col("label") == 1).alias("positives"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    # Each category has its own window partition, so counts only accumulate across the bins of numeric features.
    window = Window.partitionBy("leaf", "feature", "category").orderBy("bin")
    left_sums = {name: F.sum(name).over(window) for name in ("rows", "positives")}
    splits_df = counts_df.withColumns(
        left_sums | {"threshold": (col("highest") + lead("lowest").over(window)) / 2}
    )

    totals = {str(leaf.node): [leaf.rows, leaf.positives] for leaf in leaves}
    with_totals_df = splits_df.withColumn(
        "total", map_lookup(totals, col("leaf").cast("string"), "array<double>")
    )
    # Within a node, this is proportional to the decrease in Gini impurity.
    gain = expr(
        "try_divide(pow(positives * total[0] - rows * total[1], 2), rows * (total[0] - rows))"
    )
    best_split = F.min(
        struct(
            (-gain).alias("loss"),
            "feature",
            "category",
            "threshold",
            "rows",
            "positives",
        )
    )
    return (
        with_totals_df.filter(gain > 0)
        .groupBy("leaf")
        .agg(best_split.alias("best"))
        .select("leaf", "best.*")
    )
