"""Logistic regression training with Spark ML.

The fitted estimators are converted to plain models, which are scored without UDFs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from classmill.functions.general import column
from classmill.functions.predictions import sigmoid
from classmill.models.logistic import TERM_SCHEMA, LogisticModel, RareTerms, Term
from classmill.operators.features import FeatureEncoder, FeatureRoles
from classmill.runtime import (
    checkpoint,
    materialize,
    create_local_dataframe,
    ensure_parallelism,
)

# Below this partition size, scheduling overhead in each solver iteration outweighs the gain from parallelism.
_MIN_PARTITION_ROWS = 20_000

_MAX_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TrainingSet:
    """Training data shared across fits. ``vectors`` has ``label`` and ``features``, one-hot encoding every category.

    ``records`` holds the source rows before encoding.
    """

    encoder: FeatureEncoder
    records: DataFrame
    vectors: DataFrame
    rows: int


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model, its non-baseline terms and the final objective value."""

    model: LogisticModel
    fitted_terms: DataFrame
    objective: float | None

    def coefficients(self) -> DataFrame:
        """Return the intercept and fitted coefficients as rows of ``term`` and ``weight``."""
        intercept = {"feature": "intercept", "weight": self.model.intercept}
        terms = create_local_dataframe(
            self.fitted_terms.sparkSession, [intercept], TERM_SCHEMA
        ).unionByName(self.fitted_terms)
        return terms.select(
            concat_ws("=", "feature", "category").alias("term"), "weight"
        )


def build_training_set(
    train: DataFrame, roles: FeatureRoles, categories_from: DataFrame | None = None
) -> TrainingSet:
    """Encode ``train`` once, fitting the category vocabulary on ``categories_from`` (``train`` by default).

    The vectors are checkpointed to truncate lineage for the iterative solvers and recover cheaply from executor loss.
    """
    encoder = FeatureEncoder.fit(
        train if categories_from is None else categories_from, roles, drop_last=False
    )
    # Declaring two classes in the metadata saves the estimators a pass to count them.
    label = (
        col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    encoded = encoder.assemble(
        ensure_parallelism(train.select(*roles.columns, "label"))
    ).select(label, "features")
    # Strip Spark ML's per-slot attribute metadata, which would otherwise be serialised with every task.
    vectors = checkpoint(
        encoded.withMetadata("features", {"ml_attr": {"num_attrs": encoder.size}})
    )
    num_rows = vectors.count()
    num_partitions = max(math.ceil(num_rows / _MIN_PARTITION_ROWS), 2)
    return TrainingSet(encoder, train, vectors.coalesce(num_partitions), num_rows)


def train_logistic(training: TrainingSet, reg: float = 0.0) -> LogisticFit:
    """Minimise the mean log loss plus ``reg / 2`` times the squared weights of the standardised features.

    With regularisation, each categorical feature's rarest category is the baseline, with weight 0. Without it, a
    baseline does not change the fit, and omitting the baseline cuts the solver's passes to about a third.

    Every category gets its own weight regardless of cardinality. Only the solver's numeric arrays are fully in memory.
    """
    encoder = training.encoder
    spark = training.vectors.sparkSession
    baselines, vectors = [], training.vectors.withColumnRenamed("features", "free")
    if reg:
        baselines = [
            encoder.starts[name] + width - 1
            for name in encoder.roles.text
            if (width := encoder.width(name))
        ]
        mask = np.ones(encoder.size)
        mask[baselines] = 0
        vectors = ElementwiseProduct(
            scalingVec=mask, inputCol="features", outputCol="free"
        ).transform(training.vectors)

    weights, intercept, objective = np.zeros(encoder.size), 0.0, None
    if training.rows:
        lr_model = LogisticRegression(
            featuresCol="free", regParam=reg, family="binomial"
        ).fit(vectors)
        weights, intercept = lr_model.coefficients.toArray(), lr_model.intercept
        objective = lr_model.summary.objectiveHistory[-1]

    terms = {
        index: Term(*slot, weights.item(index))
        for index, slot in encoder.slots().items()
    }
    fitted_terms = create_local_dataframe(
        spark,
        [terms[index]._asdict() for index in terms if index not in baselines],
        TERM_SCHEMA,
    )
    rare = None
    if encoder.index.overflow is not None:
        coefficients = spark.createDataFrame(
            pa.table({"place": np.arange(encoder.size), "weight": weights})
        )
        overflow_terms = materialize(
            encoder.overflow_slots().join(coefficients, "place")
        )
        rare_features = tuple(
            name
            for name, vocab in encoder.index.held.items()
            if len(vocab) < encoder.width(name)
        )
        rare = RareTerms(rare_features, overflow_terms.drop("place"))
        fitted_terms = fitted_terms.unionByName(
            overflow_terms.filter(~col("place").isin(baselines)).drop("place")
        )
    return LogisticFit(
        LogisticModel(encoder.roles, intercept, tuple(terms.values()), rare),
        fitted_terms,
        objective,
    )


def train_logistic_on_number(train: DataFrame, feature: str) -> LogisticFit:
    """Find the maximum-likelihood fit on one numeric feature to full precision, which Spark ML's solver does not reach.

    Each Newton iteration aggregates one weighted row per distinct value and label instead of scanning every input row.
    """
    counts = checkpoint(
        train.groupBy(column(feature).cast("double").alias("x"), "label").count()
    )
    weights = np.zeros(2)
    objective, step = _newton_step(counts, weights)
    for _ in range(_MAX_NEWTON_STEPS):
        if np.allclose(weights + step, weights, rtol=1e-6, atol=0):
            break
        loss, next_step = _newton_step(counts, weights + step)
        if loss > objective:
            step /= 2
        else:
            weights = weights + step
            objective = loss
            step = next_step
    intercept, weight = (weights + step).tolist()
    term = Term(feature, None, weight)
    model = LogisticModel(FeatureRoles.listed([], [feature]), intercept, (term,))
    return LogisticFit(
        model,
        create_local_dataframe(train.sparkSession, [term._asdict()], TERM_SCHEMA),
        objective,
    )


def _newton_step(
    counts: DataFrame, weights: np.ndarray
) -> tuple[float | None, np.ndarray]:
    """Return the mean log loss and the Newton step at the given intercept and slope."""
    intercept, slope = weights.tolist()
    scored = counts.withColumn("p", sigmoid(col("x") * slope + intercept))
    loss, *sums = scored.selectExpr(
        "sum(-count * ln(greatest(if(label = 1, p, 1 - p), 1e-300))) / sum(count)",
        *[f"sum(count * (label - p) * pow(x, {power}))" for power in (0, 1)],
        *[f"sum(count * p * (1 - p) * pow(x, {power}))" for power in (0, 1, 1, 2)],
    ).first()
    if loss is None:
        return None, np.zeros(2)
    gradient = np.array(sums[:2])
    hessian = np.reshape(sums[2:], (2, 2))
    scale = np.sqrt(np.maximum(hessian.diagonal(), 1e-100))
    return (
        loss,
        np.linalg.pinv(hessian / np.outer(scale, scale)) @ (gradient / scale) / scale,
    )
