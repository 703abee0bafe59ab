"""A generalised additive model with pairwise interactions (Lou et al., 2013).

A row's log odds are a sum of lookup table entries: one table per feature, indexed by bin, and one
per selected feature pair. Each table can be inspected and plotted directly.
"""

import itertools
from dataclasses import dataclass

import numpy as np

# L2 regularisation, which shrinks the values of leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with per-feature bin ``edges`` and ``tables`` keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(n_features, n_samples)``."""
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class CyclicBoostingTrainer:
    """Cyclic gradient boosting: each of ``cycles`` rounds adds a shallow tree to every table.

    A low learning rate keeps correlated features from absorbing each other's effects. Main effects
    are fitted first, then the top ``pairs`` interactions, ranked by the gain of their best
    four-quadrant split on the residuals.
    """

    bins: int = 32
    cycles: int = 60
    learning_rate: float = 0.1
    pairs: int = 6

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit on labels in [0, 1]. With no training rows, the model always predicts 0.5."""
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        edges = [self._edges(values) for values in features.T]
        model = AdditiveModel(float(np.log(prior / (1 - prior))), edges, {})
        bins = model.bins(features)
        log_odds = np.full(len(labels), model.intercept)

        def index_cells(term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
            shape = tuple(len(edges[feature]) + 1 for feature in term)
            return np.ravel_multi_index(bins[list(term)], shape), shape

        def build_histogram(cell: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
            """Sum the gradient and negative Hessian of the log likelihood per cell."""
            p = _sigmoid(log_odds)
            sums = [
                np.bincount(cell, stat, np.prod(shape))
                for stat in (labels - p, p * (1 - p))
            ]
            return np.reshape(sums, (2, *shape))

        def boost(terms: list[tuple[int, ...]], depth: int) -> None:
            indices = {term: index_cells(term) for term in terms}
            for _, (term, (cell, shape)) in itertools.product(
                range(self.cycles), indices.items()
            ):
                step = self.learning_rate * _fit_tree(
                    build_histogram(cell, shape), depth
                )
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step.ravel()[cell]

        boost([(feature,) for feature in range(len(edges))], depth=2)
        candidates = itertools.combinations(range(len(edges)), 2)
        ranked = sorted(
            candidates,
            key=lambda pair: -_compute_split_gains(
                build_histogram(*index_cells(pair))
            ).max(),
        )
        boost(ranked[: self.pairs], depth=1)
        return model

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Compute bin edges: half at quantiles, and half evenly spaced to cover sparse tails."""
        if not len(values):
            return values
        fractions = np.linspace(0, 1, self.bins // 2 + 1)[1:-1]
        low, high = np.quantile(values, [0.001, 0.999])
        return np.union1d(
            np.quantile(values, fractions), low + fractions * (high - low)
        )


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return each cell's leaf Newton step. Each level splits every axis once to maximise gain."""
    if depth == 0 or histogram[0].size <= 1:
        return np.full(
            histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + _L2_PENALTY)
        )
    steps = np.empty(histogram.shape[1:])
    best_split = np.unravel_index(_compute_split_gains(histogram).argmax(), steps.shape)
    for region in itertools.product(
        *((slice(0, i + 1), slice(i + 1, None)) for i in best_split)
    ):
        steps[region] = _fit_tree(histogram[:, *region], depth - 1)
    return steps


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting every axis immediately after each cell."""
    region_sums = [histogram]
    for axis in range(1, histogram.ndim):
        left_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    return sum(
        gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in region_sums
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
