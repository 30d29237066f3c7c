import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, sin

from classmill.operators import curves
from classmill.sources.datasets import read_table
from tests import brute_force
from tests.builders import create_df, collect_sorted_rows

SCHEMA = "run string, label int, probability double"


@pytest.fixture(scope="module")
def hard_runs():
    """Return labels and scores per run, covering distributions that break fixed-width binning and a null run key."""
    rng = np.random.default_rng(1)
    labels = rng.random(20_000) < 0.3
    imbalanced_labels = rng.random(20_000) < 0.001
    signal = rng.normal(labels)
    return {
        "plain": (labels, 1 / (1 + np.exp(-signal))),
        "narrow": (labels, 0.5 + 1e-9 * signal),
        "heavy tie": (
            labels,
            np.where(abs(signal - 1) < 1, 0.7, 1 / (1 + np.exp(-signal))),
        ),
        "rare positives": (
            imbalanced_labels,
            1 / (1 + np.exp(-rng.normal(4 * imbalanced_labels))),
        ),
        None: (labels[:30], rng.random(30)),
    }


@pytest.fixture(scope="module")
def scored(spark, hard_runs):
    rows = [
        (run, int(label), float(score))
        for run, run_data in hard_runs.items()
        for label, score in zip(*run_data)
    ]
    return create_df(spark, SCHEMA, rows)


def test_holdout_metrics_match_hand_computed_values(spark):
    rows = zip(
        "aaaaaaa", [1, 0, 1, 1, 0, 0, 1], [0.9, 0.9, 0.7, 0.5, 0.3, 0.1, math.nan]
    )
    [result] = collect_sorted_rows(
        curves.holdout_metrics(create_df(spark, SCHEMA, rows))
    )
    assert result == pytest.approx((3, 3, 2, 1, 2, 1, 13 / 18, 43 / 72))


def test_exact_auc_is_independent_of_partitioning(scored, hard_runs, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "37")
    actual = {
        row.run: (row.au_roc, row.au_prc)
        for row in curves.curve_areas(scored, ["run"]).collect()
    }
    assert actual == {
        run: pytest.approx(brute_force.compute_auc_metrics(*run_data), abs=1e-12)
        for run, run_data in hard_runs.items()
    }


def test_raw_score_auc_matches_unbinned_spark_evaluator(scored):
    raw_df = scored.filter("run = 'heavy tie'").withColumn(
        "raw", sin(col("probability") * 4) * 100
    )
    actual = curves.curve_areas(raw_df, score="raw").first()
    for metric, auc in (
        ("areaUnderROC", actual.au_roc),
        ("areaUnderPR", actual.au_prc),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="raw", metricName=metric, numBins=0
        )
        assert auc == pytest.approx(evaluator.evaluate(raw_df), abs=1e-12)


@pytest.mark.parametrize("broadcast", [True, False])
def test_binned_auc_approximates_exact_auc_across_distributions(
    scored, hard_runs, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(curves, "_MAX_BROADCAST_BORDERS", 0)
    actual = {
        row.run: (row.au_roc, row.au_prc)
        for row in curves.binned_areas(scored, ["run"]).collect()
    }
    assert actual == {
        run: pytest.approx(brute_force.compute_auc_metrics(*run_data), abs=1e-3)
        for run, run_data in hard_runs.items()
    }
