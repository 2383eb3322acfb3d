"""Local logistic regression for small sparse samples, where a Spark job per iteration would cost more than the fit."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np

_MAX_NEWTON_STEPS = 50
_MAX_INNER_STEPS = 100
_GRADIENT_TOLERANCE = 1e-8

# Columns with at least this scale are used to warm-start and precondition the full fit. This only affects speed.
_CORE_SCALE = 0.1
_START_GRADIENT = 1e-4

_LinearOperator = Callable[[np.ndarray], np.ndarray]


class Matrix(Protocol):
    def times(self, weights: np.ndarray) -> np.ndarray: ...

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray: ...

    def only(self, column_mask: np.ndarray) -> "Matrix":
        """Return the submatrix of the columns selected by `column_mask`."""


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_values[self.rows], self.n_columns
        )

    def only(self, column_mask: np.ndarray) -> "SparseMatrix":
        entry_mask = column_mask[self.columns]
        columns = np.cumsum(column_mask)[self.columns[entry_mask]] - 1
        return SparseMatrix(
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
            self.n_rows,
            int(column_mask.sum()),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    inputs: Matrix,
    labels: np.ndarray,
    row_mask: np.ndarray,
    scales: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the weights that minimize mean log loss plus an L2 penalty on the selected rows, using Newton's method.

    The penalty applies to each weight divided by its column's scale, so a column with scale 0 gets weight 0.
    """
    sample_weights = row_mask / row_mask.sum()
    labels = np.where(row_mask, labels, 0)
    core_mask = scales >= _CORE_SCALE
    full_loss = _LogisticLoss(inputs, scales, labels, sample_weights, penalty)
    core_loss = _LogisticLoss(
        inputs.only(core_mask), scales[core_mask], labels, sample_weights, penalty
    )

    def precondition(hessian_weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        step = gradient / penalty
        rhs = gradient[core_mask]
        step[core_mask] = _solve_conjugate_gradient(
            partial(core_loss.curvature, hessian_weights),
            rhs,
            np.copy,
            0.05 * np.linalg.norm(rhs),
        )
        return step

    weights = np.zeros(len(scales))
    weights[core_mask] = core_loss.minimize(
        weights[core_mask], lambda _, gradient: gradient, _START_GRADIENT
    )
    return scales * full_loss.minimize(weights, precondition, _GRADIENT_TOLERANCE)


@dataclass(frozen=True)
class _LogisticLoss:
    """L2-regularized log loss as a function of the scaled columns' weights. `share` holds the sample weights."""

    inputs: Matrix
    scales: np.ndarray
    labels: np.ndarray
    share: np.ndarray
    penalty: float

    def minimize(
        self,
        weights: np.ndarray,
        precondition: Callable[..., np.ndarray],
        gradient_tolerance: float,
    ) -> np.ndarray:
        margins = self._margins(weights)
        for _ in range(_MAX_NEWTON_STEPS):
            probabilities = sigmoid(margins)
            gradient = (
                self._per_column(self.share * (probabilities - self.labels))
                + self.penalty * weights
            )
            if np.linalg.norm(gradient) < gradient_tolerance:
                break
            hessian_weights = self.share * probabilities * (1 - probabilities)
            cg_tolerance = max(
                0.01 * np.linalg.norm(gradient), 0.9 * gradient_tolerance
            )
            step = _solve_conjugate_gradient(
                partial(self.curvature, hessian_weights),
                gradient,
                partial(precondition, hessian_weights),
                cg_tolerance,
            )
            margin_step = self._margins(step)
            while self._value(weights - step, margins - margin_step) > self._value(
                weights, margins
            ):
                step, margin_step = step / 2, margin_step / 2
            weights = weights - step
            margins = margins - margin_step
        return weights

    def curvature(
        self, hessian_weights: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return (
            self._per_column(hessian_weights * self._margins(direction))
            + self.penalty * direction
        )

    def _value(self, weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            self.share @ (np.logaddexp(0, margins) - self.labels * margins)
            + self.penalty / 2 * weights @ weights
        )

    def _margins(self, weights: np.ndarray) -> np.ndarray:
        return self.inputs.times(self.scales * weights)

    def _per_column(self, row_values: np.ndarray) -> np.ndarray:
        return self.scales * self.inputs.transposed_times(row_values)


def _solve_conjugate_gradient(
    matvec: _LinearOperator,
    rhs: np.ndarray,
    precondition: _LinearOperator,
    tolerance: float,
) -> np.ndarray:
    """Approximately solve `matvec(x) == rhs` for a positive definite operator by preconditioned conjugate gradients.

    The better `precondition` approximates the operator's inverse, the fewer iterations are needed.
    """
    solution = np.zeros_like(rhs)
    residual = rhs
    previous = None
    for _ in range(_MAX_INNER_STEPS):
        if np.linalg.norm(residual) <= tolerance:
            break
        direction = precondition(residual)
        if previous:
            direction = (
                direction
                - direction @ previous[1] / (previous[0] @ previous[1]) * previous[0]
            )
        product = matvec(direction)
        step_size = direction @ residual / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous = (direction, product)
    return solution
