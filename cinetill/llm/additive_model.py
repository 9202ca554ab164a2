"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned. Cyclic gradient boosting fits a tree of up to four leaves to one feature at a
time and adds the leaf values to that feature's lookup table. The feature pairs that best explain
the residuals get two-dimensional tables in the same way. The predicted log-odds are the intercept
plus one entry from each table, so the model is directly interpretable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

_BINS, _PAIR_BINS = 128, 16
_LEARNING_RATE = 0.1
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions per bin, for one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, matrix[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        log_odds = np.full(len(matrix), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(matrix)]
        return _sigmoid(log_odds)


def fit_additive_model(
    matrix: np.ndarray, labels: np.ndarray, num_rounds: int = 40, pairs: int = 8
) -> AdditiveModel:
    """Fit all main effects and the ``pairs`` strongest interactions to 0/1 labels."""
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in matrix.T]
        for num_bins in (_BINS, _PAIR_BINS)
    )
    main_effects = [
        _init_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_effects, matrix, labels, log_odds, num_rounds)

    def score_interaction(term: Term) -> float:
        sums = _build_histograms(term, term.cells(matrix), labels, log_odds)
        return sum(
            _gain(_sum_histogram(sums[leaf])) for leaf in _find_best_leaves(sums)
        )

    candidates = (
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    )
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    _boost(interactions, matrix, labels, log_odds, num_rounds)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoint bin edges at quantiles and in the widest gaps, which often separate classes."""
    values = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, num_bins, endpoint=False), method="lower"
    )
    splits = np.union1d(
        np.searchsorted(values, quantiles),
        np.argsort(np.diff(values))[-num_bins // 4 :],
    )
    splits = splits[splits < len(values) - 1]
    return (values[splits] + values[splits + 1]) / 2


def _init_term(features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
    edges = tuple(all_edges[feature] for feature in features)
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _boost(
    terms: Sequence[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Add one Newton-step tree to each term's table per round, updating ``log_odds`` in place."""
    cells_by_term = [term.cells(matrix) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            sums = _build_histograms(term, cells, labels, log_odds)
            tree = np.zeros_like(term.table)
            for leaf in _find_best_leaves(sums):
                residual_sum, hessian_sum = _sum_histogram(sums[leaf])
                tree[leaf] = _LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
            term.table[...] += tree
            log_odds += tree.ravel()[cells]


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the residuals (negative gradients) and Hessians in each cell of the term's table."""
    probabilities = _sigmoid(log_odds)
    row_stats = (labels - probabilities, probabilities * (1 - probabilities))
    sums = [np.bincount(cells, stat, term.table.size) for stat in row_stats]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _find_best_leaves(sums: np.ndarray) -> list[tuple[slice, ...]]:
    """Return the bin slices of the best tree's leaves (at most four) for a term's histograms.

    A single feature is split greedily to depth two. The two splits of a feature pair are chosen
    jointly, because each may have no gain on its own.
    """
    if sums.ndim == 2:
        return [
            (leaf,)
            for child in _find_best_split(sums, slice(0, None))
            for leaf in _find_best_split(sums, child)
        ]
    prefix = sums.cumsum(axis=0).cumsum(axis=1)
    row_prefix = prefix[:, -1:]
    col_prefix = prefix[-1:]
    total = prefix[-1, -1]
    quadrants = (
        prefix,
        row_prefix - prefix,
        col_prefix - prefix,
        total - row_prefix - col_prefix + prefix,
    )
    best_splits = np.unravel_index(sum(map(_gain, quadrants)).argmax(), sums.shape[:2])
    return list(
        product(*((slice(split + 1), slice(split + 1, None)) for split in best_splits))
    )


def _find_best_split(sums: np.ndarray, bins: slice) -> list[slice]:
    left_sums = sums[bins].cumsum(axis=0)
    if len(left_sums) < 2:
        return [bins]
    split = (
        bins.start + (_gain(left_sums) + _gain(left_sums[-1] - left_sums)).argmax() + 1
    )
    return [slice(bins.start, split), slice(split, bins.stop)]


def _sum_histogram(sums: np.ndarray) -> np.ndarray:
    return sums.reshape(-1, 2).sum(axis=0)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
