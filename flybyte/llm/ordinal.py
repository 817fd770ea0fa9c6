"""Cumulative-link (proportional odds) regression with a sparse weight vector.

With score s = weights . features, the probability of the k-th grade or higher is
sigmoid(s - threshold[k - 1]). All grades share the weights, and the thresholds are increasing.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from flybyte.llm.text_features import SparseRows

_NEW_FEATURES_PER_ROUND = 100
_MAX_STEPS = 150
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_RIDGE = 0.01
_NONZEROS_PER_PASS = 1 << 18


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model, stored as plain lists so that it is JSON-serializable."""

    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    def scores(self, cells: SparseRows, n_rows: int) -> np.ndarray:
        """Compute each row's linear score on the latent scale that the thresholds divide into grades."""
        in_model = np.isin(
            cells.columns, np.array(self.features, np.int64), kind="table"
        )
        weights = np.array(self.weights)[
            np.searchsorted(self.features, cells.columns[in_model])
        ]
        return np.bincount(
            cells.rows[in_model], weights * cells.values[in_model], n_rows
        )

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return the tail probability P(rating >= grade) for each score and grade."""
        return _sigmoid(scores[:, None] - np.array([-np.inf, *self.thresholds]))


def fit_ordinal(cells: SparseRows, ratings: np.ndarray, penalty: float) -> OrdinalModel:
    """Fit a model by minimizing the negative log-likelihood plus `penalty` times the L1 norm of the weights.

    Most weights are zero, so this uses an active-set method: each round adds the features whose gradient
    most exceeds the penalty and refits only the active set. It has converged when no such features remain
    or the loss stops decreasing.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    n_thresholds = len(grades) - 1
    cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cdf / (1 - cdf))
    parameters = np.concatenate(
        [initial_thresholds[:1], np.log(np.diff(initial_thresholds))]
    )
    active = np.empty(0, np.int64)
    scores = np.zeros(len(labels))
    best_loss = np.inf
    while n_thresholds:
        loss, score_gradient, _ = _negative_log_likelihood(
            scores, parameters[:n_thresholds], labels
        )
        weights = parameters[n_thresholds:]
        loss += penalty * np.abs(weights).sum() + _RIDGE / 2 * weights @ weights
        if not np.isfinite(loss):
            raise ArithmeticError("the ordinal fit diverged")
        abs_gradient = _gradient_magnitudes(cells, score_gradient)
        abs_gradient[active] = 0
        candidates = np.flatnonzero(abs_gradient > 1.05 * penalty)
        if not len(candidates) or loss > (1 - _TOLERANCE) * best_loss:
            break
        best_loss = loss
        new_features = candidates[
            np.argsort(-abs_gradient[candidates], kind="stable")[
                :_NEW_FEATURES_PER_ROUND
            ]
        ]
        active = np.append(active, new_features)
        parameters = np.append(parameters, np.zeros(len(new_features)))
        parameters, scores = _fit_active_set(
            _select_columns(cells, active), labels, parameters, n_thresholds, penalty
        )
        zero_idx = np.flatnonzero(parameters[n_thresholds:] == 0)
        active = np.delete(active, zero_idx)
        parameters = np.delete(parameters, zero_idx + n_thresholds)
    order = np.argsort(active)
    thresholds = _thresholds(parameters[:n_thresholds])
    weights = parameters[n_thresholds:][order]
    return OrdinalModel(
        grades.tolist(), thresholds.tolist(), active[order].tolist(), weights.tolist()
    )


def _gradient_magnitudes(cells: SparseRows, score_gradient: np.ndarray) -> np.ndarray:
    """Compute each feature's absolute gradient, in batches to avoid copying the whole sparse matrix."""
    gradient = np.zeros(cells.columns.max(initial=0) + 1, np.float32)
    for start in range(0, len(cells.rows), _NONZEROS_PER_PASS):
        rows, columns, values = (
            array[start : start + _NONZEROS_PER_PASS] for array in cells
        )
        np.add.at(gradient, columns, (score_gradient[rows] * values).astype(np.float32))
    return np.abs(gradient, out=gradient)


def _select_columns(cells: SparseRows, selected_columns: np.ndarray) -> SparseRows:
    """Select columns from a sparse matrix and reindex them in the given order."""
    column_map = np.full(cells.columns.max() + 1, -1, np.int32)
    column_map[selected_columns] = np.arange(len(selected_columns))
    entry_idx = np.flatnonzero(column_map[cells.columns] >= 0)
    rows = cells.rows[entry_idx].astype(np.intp)
    columns = column_map[cells.columns[entry_idx]].astype(np.intp)
    return SparseRows(rows, columns, cells.values[entry_idx].astype(float))


def _fit_active_set(
    cells: SparseRows,
    labels: np.ndarray,
    start: np.ndarray,
    n_thresholds: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    n_rows = len(labels)
    n_weights = len(start) - n_thresholds
    # Optimize over centred and scaled features, which speeds up convergence without changing the optimum.
    means = np.bincount(cells.columns, cells.values, n_weights) / n_rows
    sum_sq_deviations = (
        np.bincount(cells.columns, cells.values**2, n_weights) - n_rows * means**2
    )
    scales = (
        np.concatenate([np.full(n_thresholds, n_rows / 4), sum_sq_deviations + 1])
        ** -0.5
    )
    shift = np.concatenate([np.zeros(n_thresholds), means])

    def unscale_and_score(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parameters = point * scales
        parameters[0] += shift @ parameters
        return parameters, np.bincount(
            cells.rows, parameters[n_thresholds:][cells.columns] * cells.values, n_rows
        )

    def smooth_loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        parameters, scores = unscale_and_score(point)
        weights = parameters[n_thresholds:]
        loss, score_gradient, threshold_param_gradient = _negative_log_likelihood(
            scores, parameters[:n_thresholds], labels
        )
        weight_gradient = np.bincount(
            cells.columns, score_gradient[cells.rows] * cells.values, n_weights
        )
        gradient = np.concatenate(
            [threshold_param_gradient, weight_gradient + _RIDGE * weights]
        )
        return (
            loss + _RIDGE / 2 * weights @ weights,
            (gradient + gradient[0] * shift) * scales,
        )

    centred = np.concatenate([[start[0] - shift @ start], start[1:]])
    penalties = (
        np.concatenate([np.zeros(n_thresholds), np.full(n_weights, penalty)]) * scales
    )
    return unscale_and_score(_minimize_owlqn(smooth_loss, centred / scales, penalties))


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build thresholds from an unconstrained first value and log increments, which keeps them increasing."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _negative_log_likelihood(
    scores: np.ndarray, threshold_params: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to `scores` and `threshold_params`."""
    edges = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    lower_margin = scores - edges[labels]
    upper_margin = edges[labels + 1] - scores
    gaps = np.exp(threshold_params[1:])
    interior_counts = np.bincount(labels)[1:-1]
    # P(label) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap))
    loss = np.sum(np.logaddexp(0, -lower_margin) + np.logaddexp(0, -upper_margin))
    loss -= interior_counts @ np.log(-np.expm1(-gaps))
    prob_below = _sigmoid(-lower_margin)
    prob_above = _sigmoid(-upper_margin)
    threshold_gradient = (
        np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
    )
    param_gradient = np.cumsum(threshold_gradient[::-1])[::-1]
    param_gradient[1:] = gaps * (
        param_gradient[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
    )
    return loss, prob_above - prob_below, param_gradient


def _minimize_owlqn(
    smooth_loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-regularized loss by orthant-wise limited-memory quasi-Newton (Andrew and Gao, 2007)."""
    loss, gradient = smooth_loss(point)
    loss += penalties @ np.abs(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_STEPS):
        subgradient_at_zero = np.sign(gradient) * np.maximum(
            np.abs(gradient) - penalties, 0
        )
        pseudo_gradient = np.where(
            point == 0, subgradient_at_zero, gradient + penalties * np.sign(point)
        )
        orthant = np.where(point == 0, -np.sign(pseudo_gradient), np.sign(point))
        step = -_lbfgs_direction(pseudo_gradient, history)
        while True:
            trial = np.where(
                (penalties == 0) | (np.sign(point + step) == orthant), point + step, 0
            )
            trial_loss, trial_gradient = smooth_loss(trial)
            trial_loss += penalties @ np.abs(trial)
            if (
                trial_loss <= loss + 1e-4 * pseudo_gradient @ (trial - point)
                or np.abs(step).max() < _TOLERANCE
            ):
                break
            step /= 2
        point_delta = trial - point
        gradient_delta = trial_gradient - gradient
        if point_delta @ gradient_delta > 0:
            history = [
                *history[1 - _LBFGS_HISTORY_SIZE :],
                (point_delta, gradient_delta),
            ]
        improvement = loss - trial_loss
        point = trial
        loss = trial_loss
        gradient = trial_gradient
        if improvement < _TOLERANCE * loss:
            break
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for point_delta, gradient_delta in reversed(history):
        alphas.append(point_delta @ direction / (point_delta @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    for point_delta, gradient_delta in history[-1:]:
        direction *= point_delta @ gradient_delta / (gradient_delta @ gradient_delta)
    for point_delta, gradient_delta in history:
        direction += point_delta * (
            alphas.pop() - gradient_delta @ direction / (point_delta @ gradient_delta)
        )
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
