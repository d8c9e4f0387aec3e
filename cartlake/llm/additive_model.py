"""A generalised additive model with pairwise interactions (Lou, Caruana et al., KDD 2013).

The log odds are a sum of lookup table entries: one table per binned feature and one per selected
feature pair. Shallow trees are boosted cyclically, one table at a time, with a low learning rate to
spread the effect across correlated features. Each tree is accumulated into its table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from cartlake.llm.logistic import prior_logit, sigmoid

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 48
    rounds: int = 120
    pairs: int = 6
    pair_rounds: int = 40
    depth: int = 2
    learning_rate: float = 0.05
    l2: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Bin `edges` per feature and lookup `tables` per term, with one axis per term feature."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [np.searchsorted(e, column) for e, column in zip(self.edges, features.T)]
        )

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to each row's log odds, in the order of `tables`."""
        bins = self.binned(features)
        return np.array(
            [table[tuple(bins[list(term)])] for term, table in self.tables.items()]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(features).sum(axis=0))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, each in the widest gap near its quantile."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    index_chunks = np.array_split(np.arange(len(gaps)), num_bins - 1)
    split_indices = [
        chunk[gaps[chunk].argmax()] for chunk in index_chunks if gaps[chunk].any()
    ]
    return sorted_values[split_indices] + gaps[split_indices] / 2


def _fit_tree(
    gradients: np.ndarray, hessians: np.ndarray, depth: int, l2: float
) -> np.ndarray:
    """Return a greedy one-feature tree's Newton step from binned negative gradients and Hessians."""
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    left_grad = gradients.cumsum()[:-1]
    left_hess = hessians.cumsum()[:-1]
    gains = left_grad**2 / (left_hess + l2) + (grad_sum - left_grad) ** 2 / (
        hess_sum - left_hess + l2
    )
    if not depth or gains.max(initial=0) <= grad_sum**2 / (hess_sum + l2):
        return np.full(len(gradients), grad_sum / (hess_sum + l2))
    children = zip(
        *(np.split(sums, [gains.argmax() + 1]) for sums in (gradients, hessians))
    )
    return np.concatenate([_fit_tree(*child, depth - 1, l2) for child in children])


def _fit_pair_tree(
    gradients: np.ndarray, hessians: np.ndarray, l2: float
) -> np.ndarray:
    """Return the Newton step of a tree that splits once on each of two features.

    The splits are chosen jointly, since a pure interaction is not visible in either feature alone.
    """

    def quadrant_sums(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        bottom_right = total - top - left + top_left
        return np.array([[top_left, top - top_left], [left - top_left, bottom_right]])

    grad_sums = quadrant_sums(gradients)
    steps = grad_sums / (quadrant_sums(hessians) + l2)
    split_row, split_column = np.unravel_index(
        (grad_sums * steps).sum(axis=(0, 1)).argmax(), gradients.shape
    )
    rows, columns = np.indices(gradients.shape)
    return steps[
        (rows > split_row).astype(int),
        (columns > split_column).astype(int),
        split_row,
        split_column,
    ]


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions that best explain the residuals."""
    edges = [_bin_edges(column, config.bins) for column in features.T]
    model = AdditiveModel(edges, prior_logit(labels), {})
    bins = model.binned(features)
    logits = np.full(len(labels), model.intercept)

    def fit_next_tree(term: Term) -> tuple[np.ndarray, np.ndarray]:
        """Fit a tree for `term` and return its lookup table and per-row values."""
        shape = [len(edges[feature]) + 1 for feature in term]
        flat_bins = np.ravel_multi_index(bins[list(term)], shape)
        probabilities = sigmoid(logits)
        gradients, hessians = (
            np.bincount(flat_bins, derivative, np.prod(shape)).reshape(shape)
            for derivative in (
                labels - probabilities,
                probabilities * (1 - probabilities),
            )
        )
        if len(term) == 1:
            tree = _fit_tree(gradients, hessians, config.depth, config.l2)
        else:
            tree = _fit_pair_tree(gradients, hessians, config.l2)
        return tree, tree.ravel()[flat_bins]

    def boost(terms: list[Term], rounds: int) -> None:
        for term in terms * rounds:
            tree, values = fit_next_tree(term)
            model.tables[term] = model.tables.get(term, 0) + config.learning_rate * tree
            logits[:] += config.learning_rate * values

    boost([(feature,) for feature in range(len(edges))], config.rounds)
    residuals = labels - sigmoid(logits)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda p: -residuals @ fit_next_tree(p)[1],
    )
    boost(ranked_pairs[: config.pairs], config.pair_rounds)
    return model
