"""Fit a sparse rule ensemble to a bounded sample of labelled statistics.

Shallow boosted trees generate candidate rules: the path to each node is one conjunction. A logistic
regression with a lasso penalty then selects a sparse subset (Friedman and Popescu,
"Predictive learning via rule ensembles", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.3
MIN_LEAF_ROWS = 3
TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A test on the feature at index `statistic`: `> threshold` if `above`, else `<= threshold`."""

    statistic: int
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that satisfy all of the rule's conditions."""
    masks = [
        (features[:, column] > threshold) == above for column, above, threshold in rule
    ]
    return np.logical_and.reduce(masks)


def propose_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Extract rules from boosted trees, each fitted on a random half of the rows and features.

    Rules that split the rows identically are deduplicated, keeping the shortest.
    """
    rng = np.random.default_rng(seed)
    num_rows, num_features = features.shape
    residuals = labels - labels.mean()
    rules: list[Rule] = []
    for _ in range(trees):
        row_indices = rng.permutation(num_rows)[
            : max(num_rows // 2, min(num_rows, 100))
        ]
        feature_indices = rng.permutation(num_features)[: (num_features + 1) // 2]
        for rule, is_leaf in list(
            _iter_tree_paths(
                features[row_indices],
                residuals[row_indices],
                feature_indices,
                depth,
                (),
            )
        ):
            rules.append(rule)
            if is_leaf:
                mask = holds(rule, features)
                residuals[mask] -= LEARNING_RATE * residuals[mask].mean()

    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=len):
        mask = holds(rule, features)
        rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(rules_by_split.values())


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss + `penalty` * L1(weights).

    `features` must be boolean and `labels` must contain both classes. Accelerated proximal gradient
    descent runs until the optimality conditions hold to within a small fraction of the penalty.
    """
    patterns, pattern_indices, counts = np.unique(
        np.packbits(features, axis=1), axis=0, return_inverse=True, return_counts=True
    )
    sample_weights = counts / len(labels)
    positive_fractions = np.bincount(pattern_indices.ravel(), labels) / len(labels)
    means = features.mean(axis=0)
    centred = np.unpackbits(patterns, axis=1, count=len(means)) - means
    design = np.column_stack([np.ones(len(patterns)), centred])
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    while True:
        updated = lookahead - step_size * (
            design.T
            @ (sample_weights * _sigmoid(design @ lookahead) - positive_fractions)
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(thresholded - lookahead).max() <= TOLERANCE * step_size * penalty:
            return float(thresholded[0] - means @ thresholded[1:]), thresholded[1:]
        should_restart = (lookahead - thresholded) @ (thresholded - weights) > 0
        momentum_steps = 0 if should_restart else momentum_steps + 1
        weights, lookahead = thresholded, thresholded + momentum_steps / (
            momentum_steps + 3
        ) * (thresholded - weights)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _iter_tree_paths(
    features: np.ndarray,
    residuals: np.ndarray,
    feature_indices: np.ndarray,
    depth: int,
    path: Rule,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree and yield `(path, is_leaf)` for each non-root node."""
    split = (
        _find_best_split(features, residuals, feature_indices)
        if len(path) < depth
        else None
    )
    if path:
        yield path, split is None
    if split:
        feature_index, threshold = split
        for above in (False, True):
            mask = (features[:, feature_index] > threshold) == above
            child_path = (*path, Condition(feature_index, above, threshold))
            yield from _iter_tree_paths(
                features[mask], residuals[mask], feature_indices, depth, child_path
            )


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, feature_indices: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and midpoint threshold that most reduce squared error, if any does."""
    num_rows = len(residuals)
    if num_rows < 2 * MIN_LEAF_ROWS:
        return None
    order = np.argsort(features[:, feature_indices], axis=0)
    sorted_values = np.take_along_axis(features[:, feature_indices], order, axis=0)
    left_counts = np.arange(1, num_rows)[:, None]
    left_sums = np.cumsum((residuals - residuals.mean())[order], axis=0)[:-1]
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(left_counts, num_rows - left_counts) >= MIN_LEAF_ROWS
    )
    gains = (
        is_valid * left_sums**2 * num_rows / (left_counts * (num_rows - left_counts))
    )
    split_index, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[split_index, column] < 1e-9:
        return None
    return int(feature_indices[column]), float(
        sorted_values[split_index : split_index + 2, column].mean()
    )
