"""Gradient-boosted trees, trained on a bounded sample and evaluated as a Spark expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sequence

from tillmark.llm.expressions import nested_literal, let
from tillmark.llm.ordinal import minimise, sigmoid

_TREES_TYPE = "array<struct<features:array<int>,cuts:array<int>,leaves:array<double>>>"
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal `depth`, whose leaf values sum to a logit.

    Each tree stores its split `features` and thresholds (`cuts`) in level order. A row goes to the
    right child if its feature value exceeds the threshold.
    """

    depth: int
    trees: list[dict[str, list]]

    def margin(self, features: Column) -> Column:
        """Compute the raw margin (sum of leaf values) for an array of integer `features`."""
        levels = sequence(lit(1), lit(self.depth))
        num_splits = 2**self.depth - 1

        def predict_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            return tree["leaves"][aggregate(levels, lit(0), descend) - num_splits]

        trees = nested_literal(self.trees, _TREES_TYPE)
        return let(
            features,
            lambda row: aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
            ),
        )

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Compute the raw margin for each row of a NumPy feature matrix."""
        total = np.zeros(len(samples))
        for tree in self.trees:
            features = np.array(tree["features"])
            thresholds = np.array(tree["cuts"])
            node = 0
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        samples[np.arange(len(samples)), features[node]]
                        > thresholds[node]
                    )
                )
            total += np.array(tree["leaves"])[node - len(thresholds)]
        return total


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    rounds: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. Features must be small non-negative integers."""
    (num_samples, num_features), num_bins = samples.shape, int(samples.max()) + 1
    feature_bins = samples + num_bins * np.arange(num_features)
    margins, trees = np.zeros(num_samples), []
    for _ in range(rounds):
        probs = sigmoid(margins)
        derivatives = labels - probs, probs * (1 - probs)
        node, tree = np.zeros(num_samples, int), {"features": [], "cuts": []}
        for level in range(depth):
            bins = (feature_bins + (node * num_features * num_bins)[:, None]).ravel()
            neg_grad, hess = (
                np.bincount(
                    bins,
                    np.repeat(derivative, num_features),
                    (num_features * num_bins) << level,
                )
                .reshape(-1, num_features, num_bins)
                .cumsum(axis=2)
                for derivative in derivatives
            )
            gain = _leaf_gain(neg_grad, hess) + _leaf_gain(
                neg_grad[..., -1:] - neg_grad, hess[..., -1:] - hess
            )
            features, thresholds = np.divmod(
                gain.reshape(len(gain), -1).argmax(axis=1), num_bins
            )
            tree["features"] += features.tolist()
            tree["cuts"] += thresholds.tolist()
            node = 2 * node + (
                samples[np.arange(num_samples), features[node]] > thresholds[node]
            )
        neg_grad, hess = (
            np.bincount(node, derivative, 1 << depth) for derivative in derivatives
        )
        leaves = learning_rate * neg_grad / (hess + _LEAF_L2_PENALTY)
        margins += leaves[node]
        trees.append({**tree, "leaves": leaves.tolist()})
    return BoostedTrees(depth, trees)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out `margins` to calibrated logits."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ params
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return loss, (sigmoid(logits) - targets) @ design_matrix

    (slope, intercept), _ = minimise(loss_and_gradient, np.array([1.0, 0.0]))
    return float(slope), float(intercept)


def _leaf_gain(neg_grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return neg_grad**2 / (hess + _LEAF_L2_PENALTY)
