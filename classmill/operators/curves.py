"""ROC and precision-recall curves and their areas, for many models at once and holdout sets of any size.

Every public function takes rows with ``label`` and ``probability`` and filters out those that cannot be evaluated.
Each distinct probability is one threshold on the curve, with rows at or above it predicted positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from classmill.functions.general import array_literal
from classmill.functions.predictions import THRESHOLD
from classmill.operators.metrics import CONFUSION_CELLS, filter_valid_scores
from classmill.operators.ordering import running_totals
from classmill.runtime import broadcast_if_small, checkpoint

# Count column names, indexed by label (0 and 1).
_COUNT_COLUMNS = ("negatives", "positives")

# Maximum number of bin boundary values to broadcast (64 MB).
_MAX_BROADCAST_BORDERS = 8_000_000


def curve_points(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``tp``, ``fp``, ``precision``, ``recall`` and ``false_positive_rate`` at each ``threshold``."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return _exact_points(scored_df, by).select(
        *by,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        try_divide(tp, col("total_positives")).alias("recall"),
        try_divide(fp, col("total_negatives")).alias("false_positive_rate"),
    )


def curve_areas(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute the ``positives`` and ``negatives`` counts and the exact ``au_roc`` and ``au_prc`` for each group.

    The areas are null unless both labels occur. Rows are ranked by ``score``, which may also be a raw score such as
    a margin.
    """
    return _integrate_curves(_exact_points(scored_df, by, score), by)


def holdout_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``curve_areas`` metrics and the confusion matrix counts from the same scan."""
    predicted_label = (col("threshold") > THRESHOLD).cast("int")
    confusion_aggs = [
        _sum_or_zero(
            when(predicted_label == prediction, col(_COUNT_COLUMNS[label]))
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return _integrate_curves(_exact_points(scored_df, by), by, confusion_aggs)


def binned_areas(
    scored_df: DataFrame, by: Sequence[str], bins: int = 1000
) -> DataFrame:
    """Estimate ``au_roc`` and ``au_prc`` from about ``bins`` probability bins per group, without sorting the rows.

    Both areas are integrals over recall, so the bin boundaries are quantiles of the positive-class scores: no bin
    between boundaries spans more than ``2 / bins`` of the recall, regardless of the score distribution. Each boundary
    value gets its own bin, which separates heavily tied scores from adjacent ones. Results are exact for groups with
    fewer than ``bins / 2`` positives.
    """
    valid_df = filter_valid_scores(scored_df).select(*by, "label", "probability")
    num_quantiles = max(bins // 2, 2)
    quantile_levels = array_literal(
        [i / (num_quantiles - 1) for i in range(num_quantiles)], "array<double>"
    )
    quantiles = array_distinct(
        percentile_approx("probability", quantile_levels, accuracy=10 * num_quantiles)
    )
    boundaries_df = (
        valid_df.filter(col("label") == 1).groupBy(*by).agg(quantiles.alias("borders"))
    )
    # Quantile sketches depend on merge order, so checkpoint to give every task the same boundaries.
    boundaries_df = checkpoint(
        boundaries_df.select(struct(*by).alias("_group"), "borders")
    )
    boundaries_df = broadcast_if_small(
        boundaries_df, _MAX_BROADCAST_BORDERS // num_quantiles
    )
    binned_df = _with_bin(
        valid_df.withColumn("_group", struct(*by)).join(
            boundaries_df, "_group", "left"
        ),
        num_quantiles,
    )

    points_df = _label_counts(binned_df.withColumnRenamed("bin", "threshold"), by)
    window = Window.partitionBy(*by).orderBy(desc("threshold"))
    return _integrate_curves(
        points_df.withColumns(
            {f"running_{name}": F.sum(name).over(window) for name in _COUNT_COLUMNS}
        ),
        by,
    )


def _with_bin(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Add a ``bin`` column by binary search of each row's ``borders``. Odd bins hold exact boundary matches."""
    rows = rows.withColumn("below", lit(0))
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        increment_sql = f"if(get(borders, below + {step - 1}) < probability, {step}, 0)"
        rows = rows.withColumn("below", expr(f"below + {increment_sql}"))
    return rows.withColumn(
        "bin", expr("2 * below + if(get(borders, below) = probability, 1, 0)")
    )


def _label_counts(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    count_aggs = [
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(_COUNT_COLUMNS)
    ]
    return rows.groupBy(*by, "threshold").agg(*count_aggs)


def _exact_points(
    scored_df: DataFrame, by: Sequence[str], score: str = "probability"
) -> DataFrame:
    points_df = _label_counts(
        filter_valid_scores(scored_df).withColumn("threshold", col(score)), by
    )
    return running_totals(points_df, by, [desc("threshold")], _COUNT_COLUMNS)


def _sum_or_zero(count: Column | str) -> Column:
    return coalesce(F.sum(count), lit(0))


def _integrate_curves(
    points_df: DataFrame, by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Integrate both curves using the trapezoidal rule.

    The previous point is derived by subtracting each row's counts from its running totals, so no ``lag`` is needed.
    """
    positives = col("positives")
    negatives = col("negatives")
    tp = col("running_positives")
    fp = col("running_negatives")
    precision = tp / (tp + fp)
    # The precision-recall curve starts at recall 0 with the precision of its first point.
    previous_precision = coalesce(
        try_divide(tp - positives, tp + fp - positives - negatives), precision
    )
    totals_df = points_df.groupBy(*by).agg(
        _sum_or_zero("positives").alias("positives"),
        _sum_or_zero("negatives").alias("negatives"),
        *extra_aggs,
        F.sum(negatives * (tp - positives / 2)).alias("au_roc"),
        F.sum(positives * (precision + previous_precision) / 2).alias("au_prc"),
    )
    has_both_labels = (positives > 0) & (negatives > 0)
    return totals_df.withColumns(
        {
            "au_roc": when(
                has_both_labels, col("au_roc") / (positives.cast("double") * negatives)
            ),
            "au_prc": when(has_both_labels, col("au_prc") / positives),
        }
    )
