"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Features are binned, and each step of cyclic gradient boosting adds a shallow tree to one
feature's lookup table. The feature pairs that best explain the residuals get 2D tables, fitted
the same way. Scoring sums one cell from each table.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np

_L2 = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    cycles: int = 40
    rate: float = 0.1
    depth: int = 2
    bins: int = 128
    pairs: int = 4
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contribution of one feature or feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, X[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus a sum of lookup-table terms."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, X: np.ndarray, y: np.ndarray, params: BoostingParams = BoostingParams()
    ):
        """Fit on feature matrix `X` and 0/1 labels `y`. With no training rows, all scores are 0.5."""
        intercept = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        if not len(y):
            return cls(intercept, ())
        log_odds = np.full(len(y), intercept)
        main_effects = _init_terms(X, 1, params.bins)
        _boost(main_effects, X, y, log_odds, params)

        derivatives = _compute_derivatives(y, log_odds)

        def score_interaction(pair: Term) -> float:
            gradient, hessian = _build_histograms(pair, pair.cells(X), derivatives)
            return float((gradient * _fit_tree(gradient, hessian, depth=2)).sum())

        candidates = _init_terms(X, 2, params.pair_bins)
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : params.pairs
        ]
        _boost(interactions, X, y, log_odds, params)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(X)]
        return _logistic(log_odds)

    def to_json(self) -> str:
        """Serialize the model to JSON. A round trip through `from_json` gives identical scores."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str):
        """Deserialize a model produced by `to_json`."""
        payload = json.loads(text)
        terms = (
            Term(
                tuple(t["features"]),
                tuple(map(np.array, t["edges"])),
                np.array(t["table"]),
            )
            for t in payload["terms"]
        )
        return cls(payload["intercept"], tuple(terms))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(X: np.ndarray, order: int, num_bins: int) -> list[Term]:
    """Create a zero-initialized, quantile-binned term for each combination of `order` features."""
    quantiles = np.linspace(0, 1, num_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in X.T]
    return [
        Term(
            group,
            tuple(edges[f] for f in group),
            np.zeros([len(edges[f]) + 1 for f in group]),
        )
        for group in combinations(range(len(edges)), order)
    ]


def _boost(
    terms: list[Term],
    X: np.ndarray,
    y: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting, updating the terms' lookup tables and `log_odds` in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(params.cycles):
        for term, cells in zip(terms, cells_by_term):
            histograms = _build_histograms(
                term, cells, _compute_derivatives(y, log_odds)
            )
            step = params.rate * _fit_tree(*histograms, params.depth)
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _compute_derivatives(
    y: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probability = _logistic(log_odds)
    return y - probability, probability * (1 - probability)


def _build_histograms(
    term: Term, cells: np.ndarray, derivatives: tuple
) -> list[np.ndarray]:
    return [
        np.bincount(cells, d, term.table.size).reshape(term.table.shape)
        for d in derivatives
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to n-dimensional histograms and return the Newton step for each cell."""
    splits = []
    for axis in (
        axis for axis, size in enumerate(gradient.shape) if depth and size > 1
    ):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        g = gradient.sum(other_axes).cumsum()
        h = hessian.sum(other_axes).cumsum()
        gains = (g**2 / (h + _L2) + (g[-1] - g) ** 2 / (h[-1] - h + _L2))[:-1]
        splits.append((gains.max(), axis, gains.argmax() + 1))
    if not splits:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + _L2))
    _, axis, split_index = max(splits)
    children = zip(
        np.split(gradient, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)
