"""Gradient-boosted trees, trained on a bounded sample and evaluated as a SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_RIDGE = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """A leaf predicting `value`, or a split that takes `low` when the feature is <= `value`."""

    value: float
    feature: int | None = None
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.value
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features: str) -> str:
        if self.feature is None:
            return f"{self.value!r}D"
        branches = f"{self.low.sql(features)}, {self.high.sql(features)}"
        return f"if({features}[{self.feature}] <= {self.value!r}D, {branches})"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log odds are `slope * sum(tree outputs) + intercept`."""

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimise logistic loss by fitting one tree per Newton step."""
        quantiles = np.linspace(0, 1, _BINS)[:-1]
        edges = np.quantile(features, quantiles, axis=0, method="lower").T
        bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)], axis=1
        )
        slots = bins + _BINS * np.arange(len(edges))

        def build_tree(rows: np.ndarray, depth: int) -> Tree:
            residual = residuals[rows].sum()
            hessian = hessians[rows].sum() + _RIDGE
            low_residual, low_hessian = (
                np.bincount(
                    slots[rows].ravel(),
                    np.repeat(x[rows], len(edges)),
                    len(edges) * _BINS,
                )
                .reshape(-1, _BINS)
                .cumsum(axis=1)[:, :-1]
                for x in (residuals, hessians)
            )
            high_residual = residual - low_residual
            high_hessian = hessian - low_hessian
            scores = (
                low_residual**2 / (low_hessian + _RIDGE)
                + high_residual**2 / high_hessian
            )
            if depth == 0 or scores.max() - residual**2 / hessian < _MIN_GAIN:
                return Tree(float(learning_rate * residual / hessian))
            feature, split_bin = np.unravel_index(scores.argmax(), scores.shape)
            is_low = bins[rows, feature] <= split_bin
            low = build_tree(rows[is_low], depth - 1)
            high = build_tree(rows[~is_low], depth - 1)
            return Tree(float(edges[feature, split_bin]), int(feature), low, high)

        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = _logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            trees.append(build_tree(np.arange(len(labels)), depth))
            margins += trees[-1].predict(features)
        return cls(trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a model with its slope and intercept fitted on held-out data (Platt scaling)."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.stack([self._margins(features), np.ones(len(labels))], axis=1)
        coefficients = np.zeros(2)
        for _ in range(50):
            probs = _logistic(design @ coefficients)
            hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
            coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * self._margins(features) + self.intercept)

    def sql(self, features: str) -> str:
        """Return a SQL expression that predicts the probability from the array `features`."""
        margin = " + ".join(tree.sql(features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
