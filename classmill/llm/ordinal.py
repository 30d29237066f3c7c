"""Ordinal regression with a cumulative logit link over sparse binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FEATURES_PER_ROUND = 48
_MAX_ACTIVE_SET_ROUNDS = 40
_MAX_NEWTON_STEPS = 30
_MAX_SWEEPS = 20
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k]), where the score sums the weights of a row's features.

    ``grades`` and ``thresholds`` are sorted ascending. ``features`` holds the sorted ids of features with nonzero weights.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score each row, given the rows' distinct ``features`` as one flattened array and their per-row ``counts``."""
        in_model = np.isin(features, self.features)
        row_indices = np.repeat(np.arange(len(counts)), counts)[in_model]
        weights = self.weights[np.searchsorted(self.features, features[in_model])]
        return np.bincount(row_indices, weights, len(counts)).astype(np.float64)


def fit_ordinal(
    features: np.ndarray,
    counts: np.ndarray,
    grades: np.ndarray,
    l1: float = 1.0,
    l2: float = 0.01,
) -> OrdinalModel:
    """Minimise the negative log likelihood plus l1 * sum(|w|) + l2 / 2 * sum(w^2). Requires at least one row.

    The L1 penalty keeps nearly all weights at zero, so the fit uses an active-set method: each round adds the features
    whose absolute gradient most exceeds that penalty and refits with Newton steps, until no such feature remains.
    """
    levels, ranks, level_counts = np.unique(
        grades, return_inverse=True, return_counts=True
    )
    cumulative_counts = np.cumsum(level_counts)[:-1]
    thresholds = np.log(cumulative_counts / (len(grades) - cumulative_counts))
    row_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    model = OrdinalModel(levels, thresholds, np.empty(0, np.int64), np.empty(0))
    scores = np.zeros(len(counts))
    for _ in range(_MAX_ACTIVE_SET_ROUNDS):
        upper, lower = _rank_tail_probabilities(scores, model.thresholds, ranks)
        candidates = _select_features_by_gradient(
            features,
            (upper + lower - 1).astype(np.float32)[row_indices],
            model.features,
            1.01 * l1,
        )
        if not len(candidates):
            break
        model, scores = _refit(
            model,
            np.union1d(model.features, candidates),
            features,
            row_indices,
            ranks,
            l1,
            l2,
        )
    return model


def _select_features_by_gradient(
    features: np.ndarray, residuals: np.ndarray, active: np.ndarray, threshold: float
) -> np.ndarray:
    gradient = np.zeros(features.max(initial=0) + 1, np.float32)
    np.add.at(gradient, features, residuals)
    gradient[active] = 0
    candidates = np.flatnonzero(np.abs(gradient, out=gradient) > threshold)
    return candidates[
        np.argsort(-gradient[candidates], kind="stable")[:_FEATURES_PER_ROUND]
    ]


def _refit(
    model: OrdinalModel,
    active: np.ndarray,
    features: np.ndarray,
    row_indices: np.ndarray,
    ranks: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[OrdinalModel, np.ndarray]:
    """Refit on the ``active`` features, warm-starting from a model on a subset. Return the new model and row scores."""
    is_active = np.zeros(features.max() + 1, bool)
    is_active[active] = True
    design_matrix = np.zeros((len(ranks), len(active)), np.float32)
    active_mask = is_active[features]
    design_matrix[
        row_indices[active_mask], np.searchsorted(active, features[active_mask])
    ] = 1
    weights = np.zeros(len(active))
    weights[np.searchsorted(active, model.features)] = model.weights
    thresholds, weights = _solve_proximal_newton(
        design_matrix, ranks, model.thresholds, weights, l1, l2
    )
    fitted = OrdinalModel(
        model.grades, thresholds, active[weights != 0], weights[weights != 0]
    )
    return fitted, design_matrix @ weights.astype(np.float32)


def _rank_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(grade >= observed grade) and P(grade > observed grade) for each row."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return tuple(
        0.5 + 0.5 * np.tanh((scores - cutpoints[ranks + offset]) / 2)
        for offset in (0, 1)
    )


def _solve_proximal_newton(
    design_matrix: np.ndarray,
    ranks: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
    l1: float,
    l2: float,
) -> list[np.ndarray]:
    """Fit thresholds and weights by proximal Newton, backtracking until the loss drops and thresholds stay ordered."""
    n_thresholds = len(thresholds)
    params = np.concatenate([thresholds, weights])
    is_penalised = np.arange(len(params)) >= n_thresholds

    def objective(x: np.ndarray) -> float:
        likelihoods = np.subtract(
            *_rank_tail_probabilities(
                design_matrix @ x[n_thresholds:].astype(np.float32),
                x[:n_thresholds],
                ranks,
            )
        )
        if likelihoods.min() <= 0:
            return np.inf
        return (
            -np.log(likelihoods).sum()
            + l1 * np.abs(x[n_thresholds:]).sum()
            + l2 / 2 * x[n_thresholds:] @ x[n_thresholds:]
        )

    loss = objective(params)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient, hessian = _gradient_and_hessian(
            design_matrix, ranks, params[:n_thresholds], params[n_thresholds:]
        )
        ridge = np.where(is_penalised, l2, 0)
        step = (
            _coordinate_descent(
                params,
                gradient + ridge * params,
                hessian + np.diag(ridge + 1e-6),
                l1 * is_penalised,
            )
            - params
        )
        while (new_loss := objective(params + step)) > loss and np.abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        if new_loss < loss:
            params = params + step
        if new_loss > loss * (1 - _TOLERANCE):
            break
        loss = new_loss
    return np.split(params, [n_thresholds])


def _gradient_and_hessian(
    design_matrix: np.ndarray,
    ranks: np.ndarray,
    thresholds: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the negative log likelihood, with thresholds ordered before weights."""
    upper, lower = _rank_tail_probabilities(
        design_matrix @ weights.astype(np.float32), thresholds, ranks
    )
    likelihood = np.maximum(upper - lower, 1e-300)
    upper_density = upper * (1 - upper)
    lower_density = lower * (1 - lower)
    # One-hot encode the thresholds immediately below and above each row's grade.
    below, above = (
        np.equal.outer(ranks - offset, np.arange(len(thresholds))).astype(np.float64)
        for offset in (1, 0)
    )

    threshold_gradient = (upper_density / likelihood) @ below - (
        lower_density / likelihood
    ) @ above
    gradient = np.concatenate(
        [threshold_gradient, (upper + lower - 1).astype(np.float32) @ design_matrix]
    )

    densities = below * upper_density[:, None] + above * lower_density[:, None]
    coupling = (upper_density / likelihood) * (lower_density / likelihood)
    threshold_block = np.diag(densities.sum(axis=0)) + (
        (below - above).T * coupling
    ) @ (below - above)
    cross_block = -densities.T.astype(np.float32) @ design_matrix
    sqrt_densities = np.sqrt(upper_density + lower_density).astype(np.float32)[:, None]
    scaled_chunks = map(
        np.multiply,
        np.array_split(design_matrix, 16),
        np.array_split(sqrt_densities, 16),
    )
    return gradient, np.block(
        [
            [threshold_block, cross_block],
            [cross_block.T, sum(chunk.T @ chunk for chunk in scaled_chunks)],
        ]
    )


def _coordinate_descent(
    initial_params: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic approximation around ``initial_params`` by coordinate descent."""
    params = initial_params.copy()
    for _ in range(_MAX_SWEEPS):
        max_delta = 0.0
        for i, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), penalties.tolist())
        ):
            rho = curvature * params.item(i) - gradient.item(i)
            delta = (rho - min(max(rho, -penalty), penalty)) / curvature - params.item(
                i
            )
            if delta:
                params[i] += delta
                gradient = gradient + delta * hessian[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return params
