"""Gradient-boosted trees with monotonic constraints, and isotonic calibration of their margins.

MLlib's trees do not support monotonic constraints. These trees are fitted on the dense features of
a bounded sample and stored as flat arrays, so a task can score a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from crossfoot.llm.training import sigmoid

Features = Mapping[str, np.ndarray]

# Monotonic constraints: the direction the margin may move as a feature increases.
RISING, FREE, FALLING = 1, 0, -1

_QUANTILE_CUTS, _EVEN_CUTS = 127, 64


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.25
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.05


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf's child indices point to itself."""

    names: tuple[str, ...]
    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margins(self, features: Features) -> np.ndarray:
        """Return the log-odds of label 1, traversing all trees for all rows one level at a time."""
        matrix = np.column_stack([features[name] for name in self.names])
        nodes = np.tile(self.roots, (len(matrix), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(matrix, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
            nodes = np.where(go_right, self.right[nodes], self.left[nodes])
        return self.prior + self.value[nodes].sum(1)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def collect_features(
    examples: DataFrame, features: Column
) -> tuple[Features, np.ndarray]:
    """Collect a bounded sample's feature struct and `label` to the driver, in deterministic order."""
    table = examples.select(features.alias("features"), "label").select(
        "features.*", "label"
    )
    table = table.toArrow().sort_by([(name, "ascending") for name in table.columns])
    columns = {name: table[name].to_numpy() for name in table.column_names}
    labels = columns.pop("label")
    return columns, labels


def fit_forest(
    features: Features,
    labels: np.ndarray,
    constraints: Mapping[str, int],
    config: BoostingConfig,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, using the features in `constraints`.

    With no training rows, every margin is zero.
    """
    builder = _TreeBuilder(
        [features[name] for name in constraints], [*constraints.values()], config
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins, roots = np.full(len(labels), prior), []
    for _ in range(config.trees):
        roots.append(len(builder.nodes))
        predicted = sigmoid(margins)
        margins += builder.add_tree(predicted - labels, predicted * (1 - predicted))
    node_arrays = map(np.array, zip(*builder.nodes))
    return Forest(
        tuple(constraints), prior, config.depth, np.array(roots), *node_arrays
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input gives zero probabilities."""
    if not len(labels):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools: list[np.ndarray] = []
    for positives, row_count in zip(np.bincount(inverse, labels), np.bincount(inverse)):
        pool = np.array([positives, row_count, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    positives, row_count, widths = np.array(pools).T
    return Calibration(
        unique_margins, np.repeat(positives / row_count, widths.astype(int))
    )


class _TreeBuilder:
    """Builds trees on binned features, appending (feature, threshold, left, right, value) nodes."""

    def __init__(
        self, columns: list[np.ndarray], constraints: list[int], config: BoostingConfig
    ):
        self.boosting = config
        self.directions = np.array(constraints)[:, None]
        self.cuts = [_candidate_thresholds(column) for column in columns]
        self.bins = np.column_stack([*map(np.searchsorted, self.cuts, columns)])
        self.width = max(map(len, self.cuts)) + 1
        self.cells = self.bins + self.width * np.arange(len(columns))
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add one tree and return its output for each row."""
        stats = np.stack([gradients, hessians, np.ones(len(gradients))])
        outputs = np.zeros(len(gradients))

        def build_subtree(
            rows: np.ndarray, depth: int, bounds: tuple[float, float]
        ) -> int:
            node = len(self.nodes)
            value = (
                self.boosting.learning_rate
                * self._step(stats[:, rows].sum(1), bounds)[0]
            )
            self.nodes.append((0, np.inf, node, node, value))
            outputs[rows] = value
            if depth and (split := self._best_split(rows, stats, bounds)):
                feature, split_bin, midpoint = split
                # Bound both subtrees of a constrained split at the midpoint to stay monotonic.
                lower = (bounds[0], midpoint)
                upper = (midpoint, bounds[1])
                child_bounds = {
                    RISING: (lower, upper),
                    FALLING: (upper, lower),
                    FREE: (bounds, bounds),
                }
                left_bounds, right_bounds = child_bounds[self.directions[feature, 0]]
                go_right = self.bins[rows, feature] > split_bin
                left = build_subtree(rows[~go_right], depth - 1, left_bounds)
                right = build_subtree(rows[go_right], depth - 1, right_bounds)
                self.nodes[node] = (
                    feature,
                    self.cuts[feature][split_bin],
                    left,
                    right,
                    0.0,
                )
            return node

        build_subtree(np.arange(len(gradients)), self.boosting.depth, (-np.inf, np.inf))
        return outputs

    def _step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and the resulting loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self.boosting.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + 0.5 * hessian * value)

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, threshold index, mean of child values), or None."""
        flat_bins = self.cells[rows].ravel()
        num_features = len(self.cuts)
        histograms = [
            np.bincount(
                flat_bins, stat[rows].repeat(num_features), num_features * self.width
            )
            for stat in stats
        ]
        left = np.reshape(histograms, (3, num_features, self.width)).cumsum(2)
        total = left[:, :, -1:]
        right = total - left
        left_value, left_gain = self._step(left, bounds)
        right_value, right_gain = self._step(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.boosting.min_leaf_rows
        is_valid &= self.directions * (right_value - left_value) >= 0
        gains = np.where(
            is_valid, left_gain + right_gain - self._step(total, bounds)[1], -np.inf
        )
        if gains.max() <= self.boosting.min_gain:
            return None
        feature = int(gains.max(1).argmax())
        # Thresholds in the same gap between values tie. The middle one gives the widest separation.
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = int(tied_bins[len(tied_bins) // 2])
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return candidate thresholds: quantiles for dense regions, uniform steps for sparse ones."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) <= _QUANTILE_CUTS + _EVEN_CUTS:
        return midpoints
    quantiles = midpoints[
        np.linspace(0, len(midpoints) - 1, _QUANTILE_CUTS).astype(int)
    ]
    return np.union1d(quantiles, np.linspace(midpoints[0], midpoints[-1], _EVEN_CUTS))
