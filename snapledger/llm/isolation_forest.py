"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per matrix row. The root is node 1; node i has children 2i and 2i + 1.

    A sample goes right if its feature value exceeds the node's threshold. An unsplit node and its descendants have
    infinite thresholds, which route all samples to a single leaf that stores that node's path length.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    tree_rows: int

    @classmethod
    def fit(
        cls, samples: np.ndarray, trees: int, tree_rows: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of `tree_rows` rows, limiting its depth to that of a balanced tree."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(samples))
        max_depth = max(1, tree_rows - 1).bit_length()
        shape = (trees, 1 << max_depth)
        features = np.zeros(shape, np.int64)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [
                (1, 0, samples[rng.choice(len(samples), tree_rows, replace=False)])
            ]
            while stack:
                node, depth, rows = stack.pop()
                splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
                if depth == max_depth or not len(splittable_features):
                    path_lengths[tree, (node << max_depth - depth) - shape[1]] = (
                        depth + expected_depth(len(rows))
                    )
                    continue
                feature = features[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                thresholds[tree, node] = rng.uniform(
                    rows[:, feature].min(), rows[:, feature].max()
                )
                goes_right = rows[:, feature] > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, rows[~goes_right]),
                    (2 * node + 1, depth + 1, rows[goes_right]),
                ]
        return cls(features, thresholds, path_lengths, tree_rows)

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. An average path length scores 0.5, and shorter paths score higher."""
        num_leaves = self.path_lengths.shape[1]
        values = samples.ravel()
        row_starts = np.arange(len(samples)) * samples.shape[1]
        total_path_length = np.zeros(len(samples))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_starts + features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - num_leaves]
        return 2 ** (
            -total_path_length
            / len(self.features)
            / max(1.0, expected_depth(self.tree_rows))
        )


def expected_depth(num_samples: int) -> float:
    """Return the average path length in a random binary tree with `num_samples` leaves."""
    if num_samples <= 2:
        return max(0.0, num_samples - 1.0)
    return (
        2 * (math.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )
