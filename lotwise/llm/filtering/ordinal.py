"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980)."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 30
_NEW_WEIGHTS_PER_STEP = 48
_SWEEPS = 10
_TOLERANCE = 1e-3
_MIN_ROWS_PER_FEATURE = 2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights.take(self.columns) * self.values, self.n_rows
        )

    def dense(self, column_mask: np.ndarray) -> np.ndarray:
        """Return the columns selected by ``column_mask`` as a dense matrix."""
        entries = np.flatnonzero(column_mask.take(self.columns))
        matrix = np.zeros((self.n_rows, column_mask.sum()), np.float32)
        dense_idx = np.cumsum(column_mask) - 1
        matrix[self.rows[entries], dense_idx[self.columns[entries]]] = self.values[
            entries
        ]
        return matrix


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade >= grades[k + 1]) = sigmoid(features . weights - thresholds[k])."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, ratings: np.ndarray, n_columns: int, penalty: float
    ) -> "OrdinalModel":
        """Fit by maximum likelihood with L1 regularisation of strength ``penalty`` on the weights.

        Each proximal Newton step updates the thresholds and an active set made up of the non-zero
        weights and the few zero weights whose gradient most exceeds the penalty.
        """
        grades, levels = np.unique(ratings, return_inverse=True)
        weights = np.zeros(n_columns)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), weights)
        likelihood = _Likelihood(levels)
        cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
        thresholds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
        eligible = (
            np.bincount(features.columns, minlength=n_columns) >= _MIN_ROWS_PER_FEATURE
        )
        scores, loss = np.zeros(len(levels)), np.inf
        for _ in range(_MAX_STEPS):
            row_grads = likelihood.row_derivatives(scores, thresholds)[0].sum(axis=1)
            grad_terms = row_grads.take(features.rows) * features.values
            abs_grad = np.abs(np.bincount(features.columns, grad_terms, n_columns))
            active = weights != 0
            candidates = np.flatnonzero(eligible & ~active & (abs_grad > penalty))
            active[
                candidates[
                    np.argsort(-abs_grad[candidates], kind="stable")[
                        :_NEW_WEIGHTS_PER_STEP
                    ]
                ]
            ] = True
            matrix = features.dense(active)
            previous_loss = loss
            thresholds, weights[active], loss = likelihood.newton_step(
                matrix, thresholds, weights[active], penalty
            )
            scores = matrix @ weights[active].astype(np.float32)
            if previous_loss - loss < _TOLERANCE * loss:
                break
        return cls(grades, thresholds, weights)

    def tail_probabilities(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= g) for each row and each grade g."""
        cutpoints = np.append(-np.inf, self.thresholds)[: len(self.grades)]
        return _sigmoid(features.times(self.weights)[:, None] - cutpoints)


class _Likelihood:
    """Negative log-likelihood: logistic losses at a rating's two thresholds, plus a gap term."""

    def __init__(self, levels: np.ndarray):
        threshold_idx = np.arange(levels.max())
        self._side = (threshold_idx == levels[:, None] - 1).astype(float) - (
            threshold_idx == levels[:, None]
        )
        self._n_in_gap = np.bincount(levels)[1:-1]

    def loss(self, scores: np.ndarray, thresholds: np.ndarray) -> float:
        gaps = np.diff(thresholds)
        if (gaps <= 0).any():
            return np.inf
        logistic = np.logaddexp(0, self._side * (thresholds - scores[:, None]))
        return (logistic * np.abs(self._side)).sum() - self._n_in_gap @ np.log(
            -np.expm1(-gaps)
        )

    def row_derivatives(
        self, scores: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first and second derivatives of each row's logistic loss per threshold."""
        error_prob = _sigmoid(self._side * (thresholds - scores[:, None]))
        return self._side * error_prob, np.abs(self._side) * error_prob * (
            1 - error_prob
        )

    def newton_step(
        self,
        matrix: np.ndarray,
        thresholds: np.ndarray,
        weights: np.ndarray,
        penalty: float,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Take one proximal Newton step and return the thresholds, weights and penalised loss."""
        n = len(thresholds)
        start = np.append(thresholds, weights)
        penalties = penalty * (np.arange(len(start)) >= n)

        def objective(params: np.ndarray) -> float:
            scores = matrix @ params[n:].astype(np.float32)
            return self.loss(scores, params[:n]) + penalties @ np.abs(params)

        gradient, hessian = self._derivatives(matrix, thresholds, weights)
        step = _minimise_quadratic(gradient, hessian, start, penalties) - start
        initial_loss = objective(start)
        for step_size in 0.5 ** np.arange(20):
            if (
                new_loss := objective(params := start + step_size * step)
            ) < initial_loss:
                return params[:n], params[n:], new_loss
        return thresholds, weights, initial_loss

    def _derivatives(
        self, matrix: np.ndarray, thresholds: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        derivatives = self.row_derivatives(
            matrix @ weights.astype(np.float32), thresholds
        )
        row_grads, curvatures = (values.astype(np.float32) for values in derivatives)
        gap_jacobian = np.diff(np.eye(len(thresholds)), axis=0)
        gap_grad = 1 / np.expm1(np.diff(thresholds))
        threshold_grad = (
            row_grads.sum(axis=0) - (self._n_in_gap * gap_grad) @ gap_jacobian
        )
        gap_hessian = (
            gap_jacobian.T * (self._n_in_gap * gap_grad * (1 + gap_grad)) @ gap_jacobian
        )
        cross_hessian = -curvatures.T @ matrix
        scaled = matrix * np.sqrt(curvatures.sum(axis=1))[:, None]
        threshold_hessian = np.diag(curvatures.sum(axis=0)) + gap_hessian
        hessian = np.block(
            [[threshold_hessian, cross_hessian], [cross_hessian.T, scaled.T @ scaled]]
        )
        return np.append(threshold_grad, -row_grads.sum(axis=1) @ matrix), hessian


def _minimise_quadratic(
    gradient: np.ndarray, hessian: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise an L1-penalised quadratic approximation around ``start`` by coordinate descent."""
    params, gradient = start.tolist(), gradient.copy()
    curvatures = (np.diag(hessian) + 1e-6).tolist()
    for _ in range(_SWEEPS):
        for j, (curvature, penalty) in enumerate(zip(curvatures, penalties.tolist())):
            unpenalised = params[j] * curvature - gradient.item(j)
            updated = (
                unpenalised - min(max(unpenalised, -penalty), penalty)
            ) / curvature
            if updated != params[j]:
                gradient += (updated - params[j]) * hessian[j]
                params[j] = updated
    return np.array(params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
