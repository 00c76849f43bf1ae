"""A binary classification tree (CART with Gini impurity) for small labelled datasets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``verdict``, or a split that routes rows with ``feature <= threshold`` to ``low``."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int = 6,
        min_leaf: int = 2,
    ) -> DecisionTree:
        """Fit a tree by splitting greedily while impurity decreases. Ties are broken by lowest feature index."""
        n_rows = len(labels)
        n_positive = int(labels.sum())
        majority_label = 2 * n_positive > n_rows
        if max_depth == 0 or n_positive in (0, n_rows):
            return cls(majority_label)

        best_impurity = _impurity(n_positive, n_rows)
        best_split = None
        for feature, values in enumerate(features.T):
            order = np.argsort(values)
            n_low = np.arange(1, n_rows)
            n_positive_low = np.cumsum(labels[order])[:-1]
            is_valid = (np.diff(values[order]) > 0) & (
                np.minimum(n_low, n_rows - n_low) >= min_leaf
            )
            impurities = _impurity(n_positive_low, n_low) + _impurity(
                n_positive - n_positive_low, n_rows - n_low
            )
            index = np.where(is_valid, impurities, np.inf).argmin()
            if is_valid[index] and impurities[index] < best_impurity - 1e-9:
                best_impurity = impurities[index]
                best_split = (feature, float(values[order[index : index + 2]].mean()))
        if best_split is None:
            return cls(majority_label)
        is_low = features[:, best_split[0]] <= best_split[1]
        subtrees = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_low, ~is_low)
        )
        return cls(majority_label, *best_split, *subtrees)

    @classmethod
    def fit_stratified(
        cls, features: np.ndarray, labels: np.ndarray, stratum: int
    ) -> DecisionTree:
        """Split on every value of feature ``stratum`` first, so each stratum is fitted only on its own rows."""
        values = np.unique(features[:, stratum])
        if len(values) < 2:
            return cls.fit(features, labels)
        threshold = float(values[:2].mean())
        is_low = features[:, stratum] <= threshold
        subtrees = (
            cls.fit_stratified(features[mask], labels[mask], stratum)
            for mask in (is_low, ~is_low)
        )
        return cls(bool(labels.mean() > 0.5), stratum, threshold, *subtrees)

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.verdict)
        if self.low and self.high and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions


def _impurity(
    n_positive: np.ndarray | int, n_rows: np.ndarray | int
) -> np.ndarray | float:
    return n_positive * (n_rows - n_positive) / n_rows
