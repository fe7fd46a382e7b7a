"""Interpretable quality rules: a decision list learned by sequential covering.

Each rule is a conjunction of thresholds on text statistics, such as `symbols_per_word > 0.45`.
It is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining
third (Fürnkranz and Widmer, ICML 1994; Cohen, ICML 1995). The list compiles to one CASE expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from fieldhouse.llm.statistics import (
    FEATURES,
    SAMPLE_ROWS,
    LabelledExamples,
    feature,
    sample_labelled_examples,
    with_text_counts,
)
from fieldhouse.llm.texts import unique_column_name

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_FEATURE_NAMES = list(FEATURES)


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature matrix rows that satisfy the condition."""
        return (
            features[:, _FEATURE_NAMES.index(self.feature)] > self.threshold
        ) == self.above

    def column(self, counts_col: str) -> Column:
        """Return the condition as a boolean expression over a struct column of text counts."""
        value = feature(self.feature, counts_col)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection `rules`, plus two fixed limits that require no labels."""

    rules: tuple[Rule, ...] = ()
    min_words: int = 20
    max_repeat_percent: int = 30

    def breaks_limits(self, counts_col: str) -> Column:
        """Return whether a text is too short or too repetitive, regardless of the learned rules."""
        n_words = col(counts_col)["n_words"]
        n_repeat_words = col(counts_col)["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def first_match(self, counts_col: str) -> Column:
        """Return the description of the first rule that rejects a text, or null if none does."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                and_, (condition.column(counts_col) for condition in rule)
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DecisionList:
    """Learn a decision list from at most `sample_rows` labelled documents.

    See `sample_labelled_examples` for how documents are sampled. Unless the sample contains both
    good and bad texts, no rules are learned and only the fixed limits apply.
    """
    return DecisionList(
        learn_rules(sample_labelled_examples(documents, labels, sample_rows))
    )


def apply_quality_rules(
    documents: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the `REPORTED_COUNTS`, `base_failed`, the first matching `rule` and the `kept` flag.

    `base_failed` flags texts that violate the fixed limits, including null or empty texts, which
    have no words. Each row is evaluated only on its full text, so duplicate rows get the same
    result and nulls in other columns have no effect. Existing columns with the output names are
    overwritten; all others pass through.
    """
    counts_col = unique_column_name(documents, "counts")
    return (
        with_text_counts(documents, counts_col, text_col)
        .withColumns({name: col(counts_col)[name] for name in REPORTED_COUNTS})
        .withColumn("base_failed", rules.breaks_limits(counts_col))
        .withColumn("rule", rules.first_match(counts_col))
        .withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
        .drop(counts_col)
    )


def drop_rejected(
    documents: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows `apply_quality_rules` keeps, without changing columns or shuffling."""
    counts_col = unique_column_name(documents, "counts")
    is_accepted = (
        ~rules.breaks_limits(counts_col) & rules.first_match(counts_col).isNull()
    )
    return (
        with_text_counts(documents, counts_col, text_col)
        .filter(is_accepted)
        .drop(counts_col)
    )


def learn_rules(
    examples: LabelledExamples, min_support: int = 2, min_precision: float = 0.8
) -> tuple[Rule, ...]:
    """Learn rules that match bad examples, each from the examples earlier rules leave uncovered.

    Each iteration splits the remaining examples into three stratified folds, holds out each fold
    in turn and selects the best of the three candidate rules. Learning stops when no candidate
    covers `min_support` bad examples and reaches `min_precision` on both the remaining examples
    and its holdout fold.
    """
    features = examples.features
    is_bad = ~examples.good
    rules: list[Rule] = []
    while True:
        fold_ids = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3
        rule_scores: dict[Rule, float] = {}
        for holdout in (fold_ids == fold for fold in range(3)):
            if unpruned_rule := _grow_rule(features[~holdout], is_bad[~holdout]):
                rule = _prune_rule(unpruned_rule, features[holdout], is_bad[holdout])
                covered = _coverage_mask(rule, features)
                precision_margin = (is_bad - min_precision) * covered
                passes_holdout = (
                    is_bad[covered & holdout].any()
                    and precision_margin[holdout].sum() >= 0
                )
                if (
                    passes_holdout
                    and precision_margin.sum() >= 0
                    and is_bad[covered].sum() >= min_support
                ):
                    rule_scores[rule] = precision_margin.sum()
        if not rule_scores:
            return tuple(rules)
        rules.append(max(rule_scores, key=rule_scores.get))
        uncovered = ~_coverage_mask(rules[-1], features)
        features = features[uncovered]
        is_bad = is_bad[uncovered]


def _coverage_mask(rule: Sequence[Condition], features: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only bad examples."""
    rule: list[Condition] = []
    while (
        is_bad.any()
        and not is_bad.all()
        and (condition := _find_best_condition(features, is_bad))
    ):
        rule.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        is_bad = is_bad[covered]
    return tuple(rule)


def _find_best_condition(features: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest information gain, breaking ties by widest margin."""
    best_condition, best_score = None, (1e-9, 0.0)
    for name, values in zip(_FEATURE_NAMES, features.T, strict=True):
        order = np.argsort(values)
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        if not len(splits):
            continue
        margins = (sorted_values[splits + 1] - sorted_values[splits]) / (
            sorted_values[-1] - sorted_values[0]
        )
        n_bad_below = np.cumsum(is_bad[order])[splits]
        n_below = splits + 1
        counts_by_side = {
            False: (n_bad_below, n_below),
            True: (is_bad.sum() - n_bad_below, len(is_bad) - n_below),
        }
        for above, (true_positives, n_covered) in counts_by_side.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered / is_bad.mean()
            )
            best_idx = np.argmax(np.where(gains == gains.max(), margins, -1))
            if (score := (gains[best_idx], margins[best_idx])) > best_score:
                threshold = (
                    float(
                        sorted_values[splits[best_idx]]
                        + sorted_values[splits[best_idx] + 1]
                    )
                    / 2
                )
                best_condition = Condition(name, above, threshold)
                best_score = score
    return best_condition


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best Laplace-smoothed precision on holdout data."""

    def smoothed_precision(length: int) -> float:
        covered = _coverage_mask(rule[:length], features)
        return (is_bad[covered].sum() + 1) / (covered.sum() + 2)

    best_prefix = rule[: max(range(1, len(rule) + 1), key=smoothed_precision)]
    # Keep only the last condition per feature and direction, since it is the tightest bound.
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in best_prefix
        }.values()
    )
