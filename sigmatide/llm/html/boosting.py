"""Gradient-boosted trees for binary classification, small enough to ship with the tasks that parse pages."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARISATION = 4.0
_ROW_SAMPLE_RATE = 0.15
_COLUMN_SAMPLE_RATE = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order, one per row. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        total = np.zeros(len(samples))
        column_major = samples.T.ravel()
        rows = np.arange(len(samples))
        for feature_offsets, thresholds, leaves in zip(
            self.features * len(samples), self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    column_major[feature_offsets[nodes] + rows] > thresholds[nodes]
                )
            total += leaves[nodes - len(leaves)]
        return total


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 7,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, subsampling features and rows for each tree.

    Rows are sampled in proportion to their absolute residual and weighted by inverse sampling probability, so training
    time is spent on hard examples.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], np.uint8
    )
    log_odds, ensemble = np.zeros(len(samples)), []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampling_probs = np.minimum(
            _ROW_SAMPLE_RATE * np.abs(residuals) / np.abs(residuals).mean(), 1
        )
        rows = np.flatnonzero(rng.random(len(samples)) < sampling_probs)
        columns = rng.permutation(len(bin_edges))[
            : max(1, round(_COLUMN_SAMPLE_RATE * len(bin_edges)))
        ]
        weighted_stats = (
            residuals[rows] / sampling_probs[rows],
            hessians[rows] / sampling_probs[rows],
        )
        features, splits, leaves = _grow_tree(
            bins[columns].take(rows, axis=1), *weighted_stats, depth
        )
        ensemble.append(
            (
                columns[features],
                bin_edges[columns[features], splits],
                learning_rate * leaves,
            )
        )
        log_odds += BoostedTrees(*(field[None] for field in ensemble[-1])).log_odds(
            samples
        )
    return BoostedTrees(*map(np.array, zip(*ensemble)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, ending in infinity. Quantiles of the distinct values keep rare flags in separate bins."""
    edges = np.quantile(
        np.unique(values), np.linspace(0, 1, _NUM_BINS - 1) ** 2, method="lower"
    )
    return np.append(edges, np.inf).astype(np.float32)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level-wise. Return each internal node's split feature and last left bin, and the leaf values."""
    features, splits = np.zeros((2, 1 << depth), np.int64)
    nodes = np.zeros(len(residuals), np.int64)
    for width in (1 << level for level in range(depth)):
        hist_idx = nodes * _NUM_BINS + bins
        left_res, left_hess = (
            np.array([np.bincount(row, values, width * _NUM_BINS) for row in hist_idx])
            .reshape(-1, width, _NUM_BINS)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        gains = left_res**2 / (left_hess + _L2_REGULARISATION) + (
            left_res[..., -1:] - left_res
        ) ** 2 / (left_hess[..., -1:] - left_hess + _L2_REGULARISATION)
        feature, split = np.divmod(
            gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1), _NUM_BINS
        )
        features[width : 2 * width], splits[width : 2 * width] = feature, split
        nodes = 2 * nodes + (bins[feature[nodes], np.arange(len(nodes))] > split[nodes])
    leaves = np.bincount(nodes, residuals, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _L2_REGULARISATION
    )
    return features, splits, leaves
