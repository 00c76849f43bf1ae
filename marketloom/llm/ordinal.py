"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each row, and ordered thresholds map the score to a grade:
``P(grade > k) = logistic(score - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketloom.llm.descent import minimize

_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        n_features: int,
        grades: np.ndarray,
        l2_penalty: float = 0.2,
        steps: int = 300,
    ) -> OrdinalModel:
        """Maximise the log-likelihood of the 0-based ``grades`` minus ``l2_penalty * ||weights||^2 / 2``.

        Weights are constrained to be non-negative: features can only raise the grade, so adding benign text cannot
        mask harmful content. Thresholds are parameterised as a first value and positive gaps to keep them ordered.
        """
        n_thresholds = int(grades.max(initial=0))

        def build_model(params: np.ndarray) -> OrdinalModel:
            return cls(params[:n_features], np.cumsum(params[n_features:]))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            model = build_model(params)
            bounds = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
            scores = features.times(model.weights)
            prob_below = _logistic(bounds[grades] - scores)
            prob_above = _logistic(scores - bounds[grades + 1])
            gap_term = 1 / np.expm1(np.diff(bounds))[grades]
            bound_grad = np.bincount(grades, prob_below + gap_term, len(bounds))
            bound_grad -= np.bincount(grades + 1, prob_above + gap_term, len(bounds))
            weight_grad = np.bincount(
                features.columns,
                features.values * (prob_above - prob_below)[features.rows],
                n_features,
            )
            return np.append(
                weight_grad + l2_penalty * model.weights,
                np.cumsum(bound_grad[-2:0:-1])[::-1],
            )

        initial_params = np.append(np.zeros(n_features), np.ones(n_thresholds))
        lower_bounds = np.append(
            np.zeros(n_features),
            np.where(np.arange(n_thresholds) > 0, _MIN_THRESHOLD_GAP, -np.inf),
        )
        return build_model(
            minimize(
                compute_gradient,
                initial_params,
                steps,
                rate=0.1,
                lower_bounds=lower_bounds,
            )
        )

    def exceedances(self, features: SparseMatrix) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``, as an array of shape (rows, thresholds)."""
        return _logistic(features.times(self.weights)[:, None] - self.thresholds)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
