"""Tests for the rule learner and boosted trees against brute-force references."""

import math
from itertools import pairwise, product

import numpy as np
import pytest

from fieldhouse.llm import quality_classifier
from fieldhouse.llm.quality_rules import Condition, learn_rules
from fieldhouse.llm.statistics import FEATURES, LabelledExamples

FEATURE_NAMES = list(FEATURES)


def filter_covered_rows(rule, rows):
    return [
        row
        for row in rows
        if all((row[c.feature] > c.threshold) == c.above for c in rule)
    ]


def count_bad_rows(rows):
    return sum(row["bad"] for row in rows)


def reference_grow_rule(rows):
    """Grow a rule greedily by evaluating every threshold of every feature on all rows."""
    scores = {}
    for name, above in product(FEATURE_NAMES, (False, True)):
        values = sorted({row[name] for row in rows})
        for low, high in pairwise(values):
            condition = Condition(name, above, (low + high) / 2)
            if hits := count_bad_rows(
                covered := filter_covered_rows([condition], rows)
            ):
                gain = hits * math.log2(
                    hits / len(covered) / (count_bad_rows(rows) / len(rows))
                )
                scores[condition] = gain, (high - low) / (values[-1] - values[0])
    best = max(scores, key=scores.get, default=None)
    return (
        [best, *reference_grow_rule(filter_covered_rows([best], rows))]
        if best and scores[best][0] > 1e-9
        else []
    )


def reference_prune_rule(rule, rows):
    def laplace_precision(prefix):
        return (count_bad_rows(filter_covered_rows(prefix, rows)) + 1) / (
            len(filter_covered_rows(prefix, rows)) + 2
        )

    return max(
        (rule[: end + 1] for end in range(len(rule))),
        key=laplace_precision,
        default=None,
    )


def reference_sequential_cover(rows, min_precision):
    def precision_margin(covered):
        return count_bad_rows(covered) - min_precision * len(covered)

    class_ranks = [
        sum(r["bad"] == row["bad"] for r in rows[: i + 1]) for i, row in enumerate(rows)
    ]
    candidates = []
    for fold in range(3):
        grow_set = [row for row, rank in zip(rows, class_ranks) if rank % 3 != fold]
        prune_set = [row for row, rank in zip(rows, class_ranks) if rank % 3 == fold]
        if rule := reference_prune_rule(reference_grow_rule(grow_set), prune_set):
            covered, prune_covered = filter_covered_rows(
                rule, rows
            ), filter_covered_rows(rule, prune_set)
            has_support = count_bad_rows(prune_covered) and count_bad_rows(covered) >= 2
            if (
                has_support
                and min(precision_margin(covered), precision_margin(prune_covered)) >= 0
            ):
                candidates.append(rule)
    if not candidates:
        return []
    best = max(
        candidates, key=lambda rule: precision_margin(filter_covered_rows(rule, rows))
    )
    return [
        best,
        *reference_sequential_cover(
            [row for row in rows if not filter_covered_rows(best, [row])], min_precision
        ),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_sequential_covering_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    features = rng.choice([0.0, 1, 2, 4, 7, 8], (120, len(FEATURE_NAMES)))
    is_bad = (features[:, 1] > 3) & (features[:, 4] < 2) | (features[:, 9] > 7)
    is_bad ^= rng.random(len(is_bad)) < 0.08
    rows = [
        dict(zip(FEATURE_NAMES, values), bad=bool(label))
        for values, label in zip(features, is_bad)
    ]

    def get_bounds(rules):
        return [{(c.feature, c.above): c.threshold for c in rule} for rule in rules]

    learned = learn_rules(LabelledExamples(features, ~is_bad), min_precision=0.75)
    assert learned and get_bounds(learned) == get_bounds(
        reference_sequential_cover(rows, 0.75)
    )


def test_gain_ties_break_by_widest_gap_then_feature_order():
    features = np.zeros((12, len(FEATURE_NAMES)))
    features[:, 2] = [0, 4, 4, 0, 0, 4, 6, 10, 10, 6, 6, 10]
    features[:, 5] = features[:, 7] = [0, 1, 1, 0, 0, 1, 9, 10, 10, 9, 9, 10]
    assert learn_rules(LabelledExamples(features, np.arange(12) < 6)) == (
        (Condition(FEATURE_NAMES[5], True, 5.0),),
    )


def fitted(histogram, leaves):
    """Return the gain and per-cell values of a tree with the given leaves."""
    values = np.zeros(histogram.shape[:-1])
    for leaf in leaves:
        values[leaf] = histogram[leaf][..., 0].sum() / (
            histogram[leaf][..., 1].sum() + 1
        )
    return (values * histogram[..., 0]).sum(), values


@pytest.mark.parametrize("seed", range(8))
def test_pairwise_tree_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    histogram = np.stack([rng.normal(size=(5, 5)), rng.random((5, 5))], axis=-1)
    trees = []
    for cut, low, high in product(range(6), repeat=3):
        leaves = [
            np.s_[:cut, :low],
            np.s_[:cut, low:],
            np.s_[cut:, :high],
            np.s_[cut:, high:],
        ]
        trees += [
            fitted(histogram, leaves),
            fitted(histogram, [leaf[::-1] for leaf in leaves]),
        ]
    _, expected = max(trees, key=lambda tree: tree[0])
    assert quality_classifier._grow_tree(histogram) == pytest.approx(expected)


def test_probabilities_match_row_by_row_table_lookups():
    features = np.random.default_rng(1).random((600, len(FEATURE_NAMES)))
    is_good = (features[:, 0] > 0.8) | (
        (features[:, 2] > 0.5) == (features[:, 7] > 0.5)
    )
    model = quality_classifier.fit_additive_model(
        LabelledExamples(features, is_good), pairs=2, max_cycles=20
    )
    assert {len(term.features) for term in model.terms} == {1, 2}

    def reference_probability(row):
        logit = model.intercept
        for term in model.terms:
            axes = zip(term.features, term.edges, strict=True)
            logit += term.table[
                tuple(sum(edge < row[i] for edge in edges) for i, edges in axes)
            ]
        return 1 / (1 + math.exp(-logit))

    boundary_row = [term.edges[0][3] for term in model.terms[: len(FEATURE_NAMES)]]
    rows = np.array([*features[:50] * 1.2 - 0.1, boundary_row])
    assert model.probabilities(rows) == pytest.approx(
        [*map(reference_probability, rows)]
    )
