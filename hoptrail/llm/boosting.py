"""Gradient-boosted trees trained on a bounded dataset. The model is small enough to ship to every task."""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
# The penalty on squared leaf values.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, stored as one array row per tree. Node n has children 2n + 1 and 2n + 2.

    Attributes:
        features: Split feature of each internal node.
        limits: Split threshold of each internal node. Values above it go to the right child.
        leaves: Contribution of each leaf to the log-odds.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimize logistic loss with Newton boosting, choosing splits from histograms of quantile-binned features."""
        bin_edges = np.quantile(
            examples, np.arange(1, NUM_BINS + 1) / NUM_BINS, axis=0, method="lower"
        ).T
        bin_edges[:, -1] = np.inf
        binned = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, examples.T)
            ],
            axis=1,
        )
        logits = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probs = _sigmoid(logits)
            gradients, hessians = labels - probs, probs * (1 - probs)
            features, bins, leaf_ids = _grow_tree(binned, gradients, hessians, depth)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, values, 1 << depth)
                for values in (gradients, hessians)
            )
            leaf_values = learning_rate * grad_sum / (hess_sum + L2_REGULARIZATION)
            logits += leaf_values[leaf_ids]
            fitted_trees.append((features, bin_edges[features, bins], leaf_values))
        return cls(*map(np.array, zip(*fitted_trees)))

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        example = np.arange(len(examples))[:, None]
        node = np.zeros((len(examples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    examples[example, self.features[tree, node]]
                    > self.limits[tree, node]
                )
            )
        return _sigmoid(self.leaves[tree, node - num_splits].sum(axis=1))


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level. Return each split's feature and last left bin, and each example's leaf index."""
    num_examples, num_features = binned.shape
    flat_bins = binned + np.arange(num_features) * NUM_BINS
    weights = [np.repeat(values, num_features) for values in (gradients, hessians)]
    node = np.zeros(num_examples, np.int64)
    splits = []
    for level in range(depth):
        shape = (1 << level, num_features, NUM_BINS)
        index = (flat_bins + node[:, None] * num_features * NUM_BINS).ravel()
        grad, hess = (
            np.bincount(index, values, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for values in weights
        )
        gains = grad**2 / (hess + L2_REGULARIZATION) + (
            grad[..., -1:] - grad
        ) ** 2 / (hess[..., -1:] - hess + L2_REGULARIZATION)
        features, bins = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), NUM_BINS
        )
        node = 2 * node + (binned[np.arange(num_examples), features[node]] > bins[node])
        splits.append([features, bins])
    return *np.hstack(splits), node


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
