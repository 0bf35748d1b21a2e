"""Learn an ordered list of human-readable rejection rules by sequential covering.

Each rule is grown by FOIL gain on two thirds of the examples not covered by earlier rules, then
pruned on the remaining third, as in Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)
FeatureArrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate over the features."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: FeatureArrays, labels: np.ndarray, min_precision: float = 0.8
) -> list[Rule]:
    """Learn rules, in evaluation order, that cover the examples labeled true (rejected).

    Learning stops at the first rule that fails on its pruning set or whose Laplace-corrected
    precision is below ``min_precision``. Returns no rules unless both classes are present.
    """
    rules: list[Rule] = []
    while True:
        prune_mask = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(
            _select_examples(features, ~prune_mask), labels[~prune_mask]
        )
        rule = _prune_rule(
            conditions, _select_examples(features, prune_mask), labels[prune_mask]
        )
        if rule is None:
            return rules
        covered = rule.holds(features)
        if (labels[covered].sum() + 1) / (covered.sum() + 2) < min_precision:
            return rules
        rules.append(rule)
        features = _select_examples(features, ~covered)
        labels = labels[~covered]


def _grow_rule(features: FeatureArrays, labels: np.ndarray) -> list[Condition]:
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            _find_best_split(name, above, values, labels)
            for name, values in features.items()
            for above in (True, False)
            if values.min() < values.max()
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _select_examples(features, covered), labels[covered]
    return conditions


def _find_best_split(
    feature_name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best split's FOIL gain, relative margin (used as a tiebreaker) and condition."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    best_index = split_indices[gains.argmax()]
    low, high = sorted(values[best_index : best_index + 2].tolist())
    margin = (high - low) / (abs(high) + abs(low))
    return (
        float(gains.max()),
        margin,
        Condition(feature_name, above, _round_between(low, high)),
    )


def _prune_rule(
    conditions: Sequence[Condition], features: FeatureArrays, labels: np.ndarray
) -> Rule | None:
    """Return the shortest rule prefix that maximizes true positives minus false positives.

    Returns ``None`` if no prefix has a positive score.
    """
    best_rule, best_score = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        covered_labels = labels[rule.holds(features)]
        if (score := covered_labels.sum() - (~covered_labels).sum()) > best_score:
            best_rule, best_score = rule, score
    return best_rule


def _round_between(low: float, high: float) -> float:
    """Return a value near the midpoint with few significant digits, falling back to ``low``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (n for n in candidates if abs(n - midpoint) < (high - low) / 4 and n < high),
        low,
    )


def _select_examples(features: FeatureArrays, mask: np.ndarray) -> FeatureArrays:
    return {name: values[mask] for name, values in features.items()}
