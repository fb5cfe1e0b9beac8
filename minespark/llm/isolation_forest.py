"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are anomalies."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees over the unit hypercube, stored as arrays of shape (trees, nodes).

    Node 1 is the root, and the children of node n are 2n and 2n + 1. Split values are drawn from the node's full
    bounding box rather than the range of its training points. Constant features therefore still get splits, so the
    forest can also isolate points with values never seen in training.
    """

    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on its own random sample of up to ``points_per_tree`` points. Features must be in [0, 1]."""
        rng, (n_points, n_features) = np.random.default_rng(seed), points.shape
        sample_size = min(n_points, points_per_tree)
        n_leaves = 1 << math.ceil(math.log2(points_per_tree))
        feature = rng.integers(n_features, size=(trees, n_leaves))
        split = np.zeros((trees, n_leaves))
        bounds_shape = (trees, 2 * n_leaves, n_features)
        tree_ids = np.arange(trees)
        low = np.zeros(bounds_shape)
        high = np.ones(bounds_shape)
        for node in range(1, n_leaves):
            axis = feature[:, node]
            children = slice(2 * node, 2 * node + 2)
            split[:, node] = rng.uniform(
                low[tree_ids, node, axis], high[tree_ids, node, axis]
            )
            low[:, children], high[:, children] = (
                low[:, node, None],
                high[:, node, None],
            )
            high[tree_ids, 2 * node, axis] = low[tree_ids, 2 * node + 1, axis] = split[
                :, node
            ]
        forest = cls(
            feature,
            split,
            np.zeros((trees, 2 * n_leaves)),
            max(1.0, float(_average_path_length(np.array(sample_size)))),
        )
        samples = np.column_stack(
            [rng.choice(n_points, sample_size, replace=False) for _ in tree_ids]
        )
        counts = np.array(
            [
                np.bincount(leaves, minlength=2 * n_leaves)
                for leaves in forest._leaves(points, samples).T
            ]
        )
        for node in range(n_leaves - 1, 0, -1):
            counts[:, node] = counts[:, 2 * node] + counts[:, 2 * node + 1]
        # A path ends at the first node with at most one sample. Leaves with more add the expected remaining depth.
        for node in range(2, 2 * n_leaves):
            forest.path_length[:, node] = forest.path_length[:, node // 2] + (
                counts[:, node // 2] > 1
            )
        forest.path_length[:, n_leaves:] += _average_path_length(counts[:, n_leaves:])
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score in [0, 1] for each point. Shorter average paths score higher."""
        leaves = self._leaves(points, np.arange(len(points))[:, None])
        lengths = self.path_length[np.arange(len(self.feature)), leaves]
        return 2.0 ** (-lengths.mean(axis=1) / self.usual_length)

    def _leaves(self, points: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the leaves the selected points reach. ``indices`` has one column per tree, or one shared by all."""
        trees, n_leaves = self.feature.shape
        node = np.ones((len(indices), trees), np.int32)
        tree_ids = np.arange(trees)
        for _ in range(n_leaves.bit_length() - 1):
            node = 2 * node + (
                points[indices, self.feature[tree_ids, node]]
                >= self.split[tree_ids, node]
            )
        return node


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the expected depth at which random splits isolate one of ``n_samples`` points."""
    clamped = np.maximum(n_samples, 3)
    return np.where(
        n_samples > 2,
        2 * (np.log(clamped - 1) + np.euler_gamma - (clamped - 1) / clamped),
        n_samples == 2,
    )
