"""Score text quality using a generalised additive model with pairwise interactions.

The log-odds that a text is high quality are a sum of table lookups: one table per text statistic,
and one for each of a few pairs of statistics. The tables are fitted by cyclic boosting of shallow
trees, one table at a time (Lou, Caruana, Gehrke and Hooker, KDD 2013), so each can be plotted and
interpreted on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldhouse.llm.statistics import (
    FEATURES,
    SAMPLE_ROWS,
    LabelledExamples,
    build_feature_matrix,
    sample_labelled_examples,
)
from fieldhouse.llm.texts import apply_text_udf

_NUM_BINS = 64
_NUM_PAIR_BINS = 16
_LEARNING_RATE = 0.1
_RIDGE = 1.0
# Stop boosting after this many cycles without the validation loss improving by the tolerance.
_EARLY_STOPPING_PATIENCE = 5
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Term:
    """A lookup `table` of log-odds with one axis per feature, binned at that feature's `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, feature_indices: tuple[int, ...], edges: Sequence[np.ndarray]
    ) -> Term:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[index] for index in feature_indices)
        return cls(
            feature_indices,
            term_edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
        )

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the features along the table's axes."""
        return tuple(list(FEATURES)[index] for index in self.features)

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return the index of each feature row in the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [
            np.searchsorted(axis_edges, features[:, index])
            for index, axis_edges in axes
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables; tens of kilobytes regardless of the training set size."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the intercept plus each term's table value for every feature row."""
        total = np.full(len(features), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(features)]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each feature row belongs to a high-quality text."""
        return _sigmoid(self.log_odds(features))


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    pairs: int = 8,
) -> AdditiveModel:
    """Fit a model on at most `sample_rows` documents, selected by `sample_labelled_examples`."""
    return fit_additive_model(
        sample_labelled_examples(documents_df, labels_df, sample_rows), pairs
    )


def score_quality(
    documents_df: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows score the same and nulls in other columns
    have no effect. A null text is scored as an empty one, whose statistics are all 0. An existing
    `score` column is replaced.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": model.probabilities(build_feature_matrix(texts))}

    return apply_text_udf(documents_df, text_col, score_batch, "score double")


def fit_additive_model(
    examples: LabelledExamples, pairs: int = 8, max_cycles: int = 200
) -> AdditiveModel:
    """Boost one main effect per feature, then the `pairs` interactions that best fit the residuals.

    Every sixth example of each class is held out for early stopping. Unless both classes are
    present, the model predicts the smoothed positive rate, or 0.5 if there are no examples. Ties
    between splits go to the lowest threshold, and ties between pairs follow the order of `FEATURES`.
    """
    features = examples.features
    labels = examples.good
    model = AdditiveModel(float(np.log((labels.sum() + 1) / ((~labels).sum() + 1))))
    if labels.all() or not labels.any():
        return model
    main_edges = [_compute_bin_edges(values, _NUM_BINS) for values in features.T]
    main_effects = [
        Term.blank((index,), main_edges) for index in range(features.shape[1])
    ]
    model = _boost_terms(model, main_effects, examples, max_cycles)

    pair_edges = [_compute_bin_edges(values, _NUM_PAIR_BINS) for values in features.T]
    log_odds = model.log_odds(features)

    def compute_interaction_gain(term: Term) -> float:
        histogram = _build_gradient_histogram(
            term, term.cells(features), labels, log_odds
        )
        return _compute_tree_gain(_grow_tree(histogram), histogram)

    candidates = [
        Term.blank(pair, pair_edges)
        for pair in combinations(range(features.shape[1]), 2)
    ]
    top_interactions = sorted(candidates, key=compute_interaction_gain, reverse=True)[
        :pairs
    ]
    return _boost_terms(model, top_interactions, examples, max_cycles)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), num_bins * 3 // 4)
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    gaps = np.union1d(quantiles[quantiles < len(distinct) - 1], widest_gaps)
    return (distinct[gaps] + distinct[gaps + 1]) / 2


def _boost_terms(
    base_model: AdditiveModel,
    terms: list[Term],
    examples: LabelledExamples,
    max_cycles: int,
) -> AdditiveModel:
    """Return `base_model` extended with `terms`, boosting one shallow tree per term in each cycle."""
    labels = examples.good
    is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 6 == 0
    train_rows = np.flatnonzero(~is_holdout)
    validation_rows = (
        np.flatnonzero(is_holdout) if len(set(labels[is_holdout])) == 2 else train_rows
    )
    cells = [term.cells(examples.features) for term in terms]
    log_odds = base_model.log_odds(examples.features)

    def compute_validation_loss() -> float:
        return np.logaddexp(
            0, np.where(labels[validation_rows], -1, 1) * log_odds[validation_rows]
        ).mean()

    best_model = base_model
    best_loss = compute_validation_loss()
    best_cycle = 0
    for cycle in range(1, max_cycles + 1):
        for index, term in enumerate(terms):
            histogram = _build_gradient_histogram(
                term, cells[index][train_rows], labels[train_rows], log_odds[train_rows]
            )
            step = _LEARNING_RATE * _grow_tree(histogram)
            terms[index] = replace(term, table=term.table + step)
            log_odds += step.ravel()[cells[index]]
        if (loss := compute_validation_loss()) < best_loss - _TOLERANCE:
            best_model = replace(base_model, terms=(*base_model.terms, *terms))
            best_loss = loss
            best_cycle = cycle
        elif cycle - best_cycle >= _EARLY_STOPPING_PATIENCE:
            break
    return best_model


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the logistic loss's residuals and Hessians per cell, stacked along the last axis."""
    probabilities = _sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _grow_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-two tree to a histogram with one Newton step and return its cell values."""
    if histogram.ndim == 2:
        return np.concatenate(
            [
                _fit_stump(child)
                for child in np.split(
                    histogram, [_compute_split_gains(histogram).argmax()]
                )
            ]
        )
    candidate_trees = (
        _fit_interaction_tree(histogram),
        _fit_interaction_tree(histogram.swapaxes(0, 1)).T,
    )
    return max(
        candidate_trees, key=lambda values: _compute_tree_gain(values, histogram)
    )


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on the first axis, then on the second axis in each child."""
    left_sums = _prefix_sums(histogram)
    children = (left_sums.swapaxes(0, 1), (left_sums[-1] - left_sums).swapaxes(0, 1))
    best_split = sum(
        _compute_split_gains(child).max(axis=0) for child in children
    ).argmax()
    rows = [
        np.tile(_fit_stump(child.sum(axis=0)), (len(child), 1))
        for child in np.split(histogram, [best_split])
    ]
    return np.concatenate(rows)


def _fit_stump(histogram: np.ndarray) -> np.ndarray:
    """Fit the best single split to a one-dimensional histogram and return its cell values."""
    leaves = np.split(histogram, [_compute_split_gains(histogram).argmax()])
    values = [leaf[:, 0].sum() / (leaf[:, 1].sum() + _RIDGE) for leaf in leaves]
    return np.repeat(values, [len(leaf) for leaf in leaves])


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting before each cell of the first axis, or after the last."""
    left_sums = _prefix_sums(histogram)
    children = (left_sums, left_sums[-1] - left_sums)
    return sum(child[..., 0] ** 2 / (child[..., 1] + _RIDGE) for child in children)


def _compute_tree_gain(values: np.ndarray, histogram: np.ndarray) -> float:
    return float((values * histogram[..., 0]).sum())


def _prefix_sums(histogram: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(histogram, axis=0, include_initial=True)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
