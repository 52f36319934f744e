"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are an intercept plus one lookup table entry per feature and per selected feature
pair. The tables are fitted by cyclic boosting: each term is updated in round-robin order with a
shallow tree over its bins, scaled by the learning rate. Each table is interpretable on its own.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation, which shrinks the values of leaves with few samples.
LEAF_L2_PENALTY = 1.0
# Every Nth row is held out as the validation set for early stopping.
VALIDATION_STEP = 6
# Stop early after PATIENCE consecutive cycles fail to reduce the validation loss by TOLERANCE.
PATIENCE, TOLERANCE = 5, 1e-4


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    learning_rate: float = 0.1
    max_cycles: int = 200


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features, with their bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bin_indices = [
            np.searchsorted(edges, values[:, feature]) for feature, edges in axes
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.take(term.cells(values))
        return total

    def probability(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(values))


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, boosting: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Rows must be in random order. A model fitted on empty input always predicts 0.5.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    )
    if len(labels) < VALIDATION_STEP:
        return model
    main_effects = [
        _init_term({feature: _bin_edges(column, boosting.bins)})
        for feature, column in enumerate(values.T)
    ]
    model = _boost(model, main_effects, values, labels, boosting)
    return _boost(
        model,
        _select_interaction_terms(model, values, labels, boosting),
        values,
        labels,
        boosting,
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingConfig,
) -> AdditiveModel:
    """Fit the zero-initialised terms on top of ``model`` and return the best checkpoint."""
    is_validation = np.arange(len(labels)) % VALIDATION_STEP == 0
    cells_by_term = [term.cells(values) for term in terms]
    log_odds = model.log_odds(values)

    def validation_loss() -> float:
        logits = log_odds[is_validation]
        return np.mean(np.logaddexp(0, logits) - labels[is_validation] * logits)

    best_model = model
    best_loss = validation_loss()
    best_cycle = 0
    for cycle in range(1, boosting.max_cycles + 1):
        for term, cells in zip(terms, cells_by_term, strict=True):
            sums = _histogram(
                cells,
                _gradients_and_hessians(log_odds, labels) * ~is_validation,
                term.table.shape,
            )
            tree = (
                _fit_interval_tree(sums)
                if len(term.features) == 1
                else _fit_quadrant_tree(sums)[1]
            )
            term.table[...] += boosting.learning_rate * tree
            log_odds += boosting.learning_rate * tree.take(cells)
        if (loss := validation_loss()) < best_loss - TOLERANCE:
            term_copies = (
                Term(term.features, term.edges, term.table.copy()) for term in terms
            )
            best_model = AdditiveModel(model.intercept, (*model.terms, *term_copies))
            best_loss, best_cycle = loss, cycle
        elif cycle - best_cycle >= PATIENCE:
            break
    return best_model


def _select_interaction_terms(
    model: AdditiveModel,
    values: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingConfig,
) -> list[Term]:
    """Return zero-initialised terms for the feature pairs with the highest single-tree gain."""
    derivatives = _gradients_and_hessians(model.log_odds(values), labels)
    edges = [_bin_edges(column, boosting.pair_bins) for column in values.T]
    bin_indices = [np.searchsorted(*axis) for axis in zip(edges, values.T, strict=True)]

    def interaction_gain(pair: tuple[int, int]) -> float:
        shape = tuple(len(edges[feature]) + 1 for feature in pair)
        cells = np.ravel_multi_index([bin_indices[feature] for feature in pair], shape)
        return _fit_quadrant_tree(_histogram(cells, derivatives, shape))[0]

    splittable_features = [
        feature for feature, feature_edges in enumerate(edges) if len(feature_edges)
    ]
    top_pairs = sorted(
        combinations(splittable_features, 2), key=interaction_gain, reverse=True
    )[: boosting.pairs]
    return [
        _init_term({feature: edges[feature] for feature in pair}) for pair in top_pairs
    ]


def _fit_interval_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree of the given depth on one feature and return its value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.full(sums.shape[1], _leaf_value(total))
    left = sums.cumsum(axis=1)[:, :-1]
    split = 1 + (_leaf_gain(left) + _leaf_gain(total - left)).argmax()
    return np.concatenate(
        [_fit_interval_tree(child, depth - 1) for child in np.hsplit(sums, [split])]
    )


def _fit_quadrant_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree that splits each of two features once.

    The splits are chosen jointly, since neither alone has any gain on a pure interaction.
    """
    cumulative = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = cumulative[:, :-1, :-1]
    top = cumulative[:, :-1, -1:]
    left = cumulative[:, -1:, :-1]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        cumulative[:, -1:, -1:] - top - left + top_left,
    ]
    gains = sum(map(_leaf_gain, quadrants))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row, column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(sums.shape[1:])
    return gains[row, column], leaf_values[2 * (rows > row) + (columns > column)]


def _gradients_and_hessians(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probability = _sigmoid(log_odds)
    return np.stack([labels - probability, probability * (1 - probability)])


def _histogram(
    cells: np.ndarray, derivatives: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges on both sides of each quantile, midway between adjacent distinct values."""
    distinct = np.unique(column)
    quantiles = np.quantile(
        column, np.linspace(0, 1, num_bins // 2 + 2)[1:-1], method="lower"
    )
    positions = np.searchsorted(distinct, quantiles)
    split_indices = np.intersect1d(
        np.concatenate([positions - 1, positions]), np.arange(len(distinct) - 1)
    )
    return (
        distinct[split_indices].astype(np.float64) + distinct[split_indices + 1]
    ) / 2


def _init_term(edges: dict[int, np.ndarray]) -> Term:
    table = np.zeros([len(feature_edges) + 1 for feature_edges in edges.values()])
    return Term(tuple(edges), tuple(edges.values()), table)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
