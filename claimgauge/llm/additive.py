"""A generalised additive model with pairwise interactions, based on Lou et al. (2013).

The log odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. Cyclic boosting
adds one shallow tree to each table in turn, which spreads the effect across correlated features. Interaction terms
are then selected and fitted on the residuals of the main effects.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; ``pairs`` is the number of interaction terms."""

    bins: int = 32
    cycles: int = 100
    pairs: int = 8
    pair_cycles: int = 40
    learning_rate: float = 0.04
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps each term (one or two feature indices) to its per-bin log-odds contributions."""

    bin_edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.bin_edges, features.T, strict=True)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the model to binary (0/1) labels. With no training rows, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(column, config.bins) for column in features.T],
        intercept,
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def get_table_shape(term: Term) -> list[int]:
        return [len(model.bin_edges[feature]) + 1 for feature in term]

    def get_cell_indices(term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[feature] for feature in term], get_table_shape(term)
        )

    def fit_tree(term: Term, cell_indices: np.ndarray) -> tuple[np.ndarray, float]:
        probs = _sigmoid(log_odds)
        derivatives = (labels - probs, probs * (1 - probs))
        histogram = np.stack(
            [
                np.bincount(cell_indices, weights, np.prod(get_table_shape(term)))
                for weights in derivatives
            ]
        )
        return _fit_shallow_tree(
            histogram.reshape(2, *get_table_shape(term)), config.ridge
        )

    def boost_terms(terms: list[Term], cycles: int) -> None:
        cells_by_term = {term: get_cell_indices(term) for term in terms}
        for term in terms * cycles:
            step = config.learning_rate * fit_tree(term, cells_by_term[term])[0]
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells_by_term[term]]

    nonconstant_features = [
        feature for feature, edges in enumerate(model.bin_edges) if len(edges)
    ]
    boost_terms([(feature,) for feature in nonconstant_features], config.cycles)
    pairs_by_gain = sorted(
        combinations(nonconstant_features, 2),
        key=lambda pair: -fit_tree(pair, get_cell_indices(pair))[1],
    )
    boost_terms(pairs_by_gain[: config.pairs], config.pair_cycles)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: half at quantiles, half evenly spaced to cover sparse tails."""
    distinct = np.unique(values).astype(float)
    if len(distinct) < 2:
        return np.empty(0)
    levels = np.linspace(0, 1, num_bins // 2, endpoint=False)
    target_edges = np.concatenate(
        [
            np.quantile(values, levels),
            distinct[0] + levels * (distinct[-1] - distinct[0]),
        ]
    )
    upper_indices = np.unique(
        np.searchsorted(distinct, target_edges, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _fit_shallow_tree(histogram: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree and return its per-bin Newton steps and its gain.

    ``histogram`` holds the gradient and Hessian sums for each bin. For a feature pair, the tree splits on one
    feature and then the other, in whichever order gives the higher gain.
    """
    if histogram.ndim == 3:
        steps, gain = _fit_interaction_tree(histogram, ridge)
        transposed_steps, transposed_gain = _fit_interaction_tree(
            histogram.swapaxes(1, 2), ridge
        )
        return (
            (steps, gain)
            if gain >= transposed_gain
            else (transposed_steps.T, transposed_gain)
        )
    split_index = _compute_split_gains(histogram, ridge).argmax() + 1
    steps, gains = zip(
        *(
            _fit_stump(child, ridge)
            for child in np.split(histogram, [split_index], axis=1)
        ),
        strict=True,
    )
    return np.concatenate(steps), sum(gains)


def _fit_interaction_tree(
    histogram: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit all three splits jointly, because the root split alone has no gain for a pure interaction."""
    children = [
        child.swapaxes(1, 2) for child in _compute_split_sums(histogram.swapaxes(1, 2))
    ]
    best_split = sum(
        _compute_split_gains(child, ridge).max(axis=1) for child in children
    ).argmax()
    steps, gains = zip(
        *(_fit_stump(child[:, best_split], ridge) for child in children), strict=True
    )
    return np.repeat(
        steps, [best_split + 1, histogram.shape[1] - best_split - 1], axis=0
    ), sum(gains)


def _fit_stump(histogram: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    num_bins = histogram.shape[1]
    leaf_starts = (
        [0, _compute_split_gains(histogram, ridge).argmax() + 1]
        if num_bins > 1
        else [0]
    )
    gradients, hessians = np.add.reduceat(histogram, leaf_starts, axis=1)
    steps = gradients / (hessians + ridge)
    return np.repeat(steps, np.diff([*leaf_starts, num_bins])), float(steps @ gradients)


def _compute_split_sums(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right sums for each candidate split along the last axis."""
    prefix_sums = histogram.cumsum(axis=-1)
    return prefix_sums[..., :-1], prefix_sums[..., -1:] - prefix_sums[..., :-1]


def _compute_split_gains(histogram: np.ndarray, ridge: float) -> np.ndarray:
    return sum(
        gradients**2 / (hessians + ridge)
        for gradients, hessians in _compute_split_sums(histogram)
    )
