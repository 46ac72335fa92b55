"""Tests boosted tree training, monotonic constraints and isotonic calibration."""

from __future__ import annotations

import numpy as np
import pytest

from crossfoot.llm.trees import (
    FALLING,
    FREE,
    RISING,
    BoostingConfig,
    fit_calibration,
    fit_forest,
)


def sample(seed: int, rows: int = 3000):
    rng = np.random.default_rng(seed)
    features = dict(zip("abc", rng.random((3, rows))))
    in_range = (features["a"] > 0.3) & (features["a"] < 0.8)
    return features, (in_range & (features["b"] < 0.6)).astype(int)


def test_learns_feature_interaction():
    forest = fit_forest(*sample(1), dict.fromkeys("abc", FREE), BoostingConfig())
    features, labels = sample(2)
    assert ((forest.margins(features) > 0) == labels).mean() > 0.99


def test_vectorized_scoring_matches_tree_traversal():
    forest = fit_forest(*sample(1), dict.fromkeys("abc", FREE), BoostingConfig(trees=8))
    features, _ = sample(2, rows=40)

    def traverse(node: int, row: tuple) -> float:
        if forest.left[node] == node:
            return forest.value[node]
        above_threshold = row[forest.feature[node]] > forest.threshold[node]
        return traverse(
            forest.right[node] if above_threshold else forest.left[node], row
        )

    expected = [
        sum(traverse(root, row) for root in forest.roots)
        for row in zip(*features.values())
    ]
    assert forest.margins(features) - forest.prior == pytest.approx(expected)


@pytest.mark.parametrize("direction", [RISING, FALLING])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    forest = fit_forest(
        *sample(1), {"a": direction, "b": FREE, "c": FREE}, BoostingConfig(depth=4)
    )
    features, _ = sample(2, rows=200)
    margins = [
        forest.margins(features | {"a": np.full(200, a)}) for a in np.linspace(0, 1, 60)
    ]
    deltas = direction * np.diff(margins, axis=0)
    assert deltas.min() > -1e-12 and deltas.max() > 0


def test_calibration_matches_isotonic_min_max_formula():
    rng = np.random.default_rng(3)
    margins = rng.integers(0, 25, 300)
    labels = (rng.random(300) < margins / 25).astype(int)

    def compute_label_mean(low: int, high: int) -> float:
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(compute_label_mean(low, high) for high in range(margin, 25))
            for low in range(margin + 1)
        )
        for margin in range(25)
    ]
    assert fit_calibration(margins, labels)(np.arange(25)) == pytest.approx(expected)
