"""A logistic generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Each term is a lookup table over the bins of one or two features. The tables are fitted by cyclic gradient boosting
of shallow trees, one term at a time in a fixed order, so that no feature absorbs the effect of a correlated one.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

MAX_BINS = 256
# Number of bins per feature in a pairwise interaction term.
PAIR_BINS = 16


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for boosting the main effects and the ``n_pairs`` strongest pairwise interactions.

    On a small training set, a feature may separate the classes by only a narrow margin. Sets with fewer than
    ``min_rows`` examples are therefore oversampled, with multiplicative noise of relative scale ``blur`` on the copies.
    """

    rounds: int = 100
    pair_rounds: int = 40
    n_pairs: int = 8
    learning_rate: float = 0.05
    leaf_penalty: float = 1.0
    min_rows: int = 2000
    blur: float = 0.15


@dataclass(frozen=True)
class Term:
    """Log-odds lookup over binned ``features``: ``table`` has one axis per feature, with bin edges in ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        """Create a zero-initialized term, binned by each feature's entry in ``edges``."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose log-odds are the ``intercept`` plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Unless both classes are present, the model has no terms and predicts the smoothed positive rate for every row.
    """
    n_positive = int(labels.sum())
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel(intercept, ())
    extra_rows = np.arange(len(labels), config.min_rows) % len(labels)
    noise = np.random.default_rng(0).lognormal(0, config.blur, values[extra_rows].shape)
    values, labels = np.vstack([values, values[extra_rows] * noise]), np.concatenate(
        [labels, labels[extra_rows]]
    )
    trainer = _BoostingTrainer(values, labels, np.full(len(labels), intercept), config)
    features = range(values.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, n_bins) for column in values.T]
        for n_bins in (MAX_BINS, PAIR_BINS)
    )

    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    trainer.cycle(main_effects, config.rounds)
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=trainer.promise, reverse=True)[
        : config.n_pairs
    ]
    trainer.cycle(interactions, config.pair_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


@dataclass
class _BoostingTrainer:
    values: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    boosting: BoostingConfig

    def cycle(self, terms: list[Term], rounds: int) -> None:
        term_cells = [(term, term.cells(self.values)) for term in terms]
        for _ in range(rounds):
            for term, cells in term_cells:
                step = self.boosting.learning_rate * self._next_tree(term, cells)[1]
                term.table[...] += step
                self.log_odds += step.ravel()[cells]

    def promise(self, term: Term) -> float:
        return self._next_tree(term, term.cells(self.values))[0]

    def _next_tree(self, term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        """Fit a depth-two tree to the per-cell gradient and Hessian sums, and return its gain and Newton steps."""
        probs = _sigmoid(self.log_odds)
        penalty = self.boosting.leaf_penalty
        grad_hess = (self.labels - probs, probs * (1 - probs))
        hist = np.stack(
            [
                np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
                for stat in grad_hess
            ]
        )
        if len(term.features) == 1:
            return _fit_single_feature_tree(hist, 2, penalty)
        (gain, steps), (swapped_gain, swapped_steps) = _fit_interaction_tree(
            hist, penalty
        ), _fit_interaction_tree(hist.swapaxes(1, 2), penalty)
        return (
            (gain, steps) if gain >= swapped_gain else (swapped_gain, swapped_steps.T)
        )


def _leaf_gain(hist: np.ndarray, penalty: float) -> np.ndarray:
    return hist[0] ** 2 / (hist[1] + penalty)


def _split_gains(hist: np.ndarray, penalty: float) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis; the final entry is the gain with no split."""
    left_sums = hist.cumsum(axis=-1)
    return _leaf_gain(left_sums, penalty) + _leaf_gain(
        left_sums[..., -1:] - left_sums, penalty
    )


def _fit_single_feature_tree(
    hist: np.ndarray, depth: int, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a tree on one feature using greedy splits."""
    total, n_bins = hist.sum(axis=1), hist.shape[1]
    if depth == 0 or n_bins < 2:
        return _leaf_gain(total, penalty), np.full(
            n_bins, total[0] / (total[1] + penalty)
        )
    children = np.split(hist, [_split_gains(hist, penalty).argmax() + 1], axis=1)
    gains, steps = zip(
        *(_fit_single_feature_tree(child, depth - 1, penalty) for child in children)
    )
    return sum(gains), np.concatenate(steps)


def _fit_interaction_tree(hist: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Fit a tree that splits on the first feature at the root and on the second feature in each child.

    The three splits are optimized jointly, since the root split of a pure interaction has no gain by itself.
    """
    left_sums = hist.cumsum(axis=1)
    gains = sum(
        _split_gains(side, penalty).max(axis=-1)
        for side in (left_sums, left_sums[:, -1:] - left_sums)
    )
    children = np.split(hist, [gains.argmax() + 1], axis=1)
    steps = [
        np.tile(
            _fit_single_feature_tree(child.sum(axis=1), 1, penalty)[1],
            (child.shape[1], 1),
        )
        for child in children
    ]
    return gains.max(), np.concatenate(steps)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges midway between each quantile and the next larger distinct value."""
    distinct = np.unique(column)
    indices = np.unique(
        np.searchsorted(
            distinct, np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
