"""Decision lists of threshold rules, learned by sequential covering.

Rules are grown and pruned as in Cohen, "Fast Effective Rule Induction" (1995): conditions are added by information
gain on a growing set (two thirds of the rows), then removed if they do not help on a pruning set (the other third).
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PRUNING_FRACTION = 1 / 3

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature (``statistic``) against a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def holds[Values: (Column, pd.Series)](self, values: Values) -> Values:
        """Evaluate the condition on the given feature values."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. Predicts the opposite of ``default`` for rows that meet every condition of any rule."""

    rules: tuple[tuple[Condition, ...], ...]
    default: bool

    def deciding_rule(self) -> Column:
        """Return the first matching rule as a string, or null if none matches. Null features satisfy no condition."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(is_match, " and ".join(map(str, rule)))
        return case_expr

    def verdict(self) -> Column:
        """Return the label predicted from a row's feature columns."""
        return self.deciding_rule().isNull() == self.default


def learn_decision_list(
    features: pd.DataFrame, labels: pd.Series, min_support: int = 2
) -> DecisionList:
    """Learn rules for the minority class of boolean ``labels``. On a tie or empty input, the default label is true.

    Each rule correctly classifies at least ``min_support`` rows not covered by earlier rules. Training stops at the
    first rule that is wrong at least as often as it is right on the pruning set.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, rules = labels != default, []
    rng = np.random.default_rng(0)
    while is_target.sum() >= min_support:
        random_values = pd.Series(rng.random(len(is_target)), is_target.index)
        prune_mask = random_values.groupby(is_target).rank(pct=True) <= PRUNING_FRACTION
        rule = _prune_rule(
            _grow_rule(features[~prune_mask], is_target[~prune_mask]),
            features[prune_mask],
            is_target[prune_mask],
        )
        covered = _coverage_mask(rule, features)
        if (
            not rule
            or is_target[covered].sum() < min_support
            or is_target[covered].mean() <= 0.5
        ):
            break
        rules.append(rule)
        features = features[~covered]
        is_target = is_target[~covered]
    return DecisionList(tuple(rules), default)


def _coverage_mask(rule: Sequence[Condition], features: pd.DataFrame) -> pd.Series:
    masks = (condition.holds(features[condition.statistic]) for condition in rule)
    return reduce(operator.and_, masks, pd.Series(True, features.index))


def _grow_rule(features: pd.DataFrame, is_target: pd.Series) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only target rows are covered or no gain is positive."""
    rule = ()
    while is_target.any() and not is_target.all():
        candidates = [
            _find_best_threshold(features[name], comparison, is_target)
            for name in features
            for comparison in _COMPARISONS
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = _coverage_mask([condition], features)
        features, is_target = features[covered], is_target[covered]
    return rule


def _find_best_threshold(
    values: pd.Series, comparison: str, is_target: pd.Series
) -> tuple[float, float, Condition | None]:
    """Return the gain, normalised margin and condition of the best split between two adjacent values."""
    counts = is_target.groupby(values).agg(["sum", "size"])
    if len(counts) < 2:
        return 0.0, 0.0, None
    cumulative = counts.cumsum().to_numpy()
    n_target, n_covered = (
        cumulative[:-1] if comparison == "<=" else cumulative[-1] - cumulative[:-1]
    ).T
    gains = n_target * np.log2(np.maximum(n_target, 1) / n_covered / is_target.mean())
    best_idx = gains.argmax()
    lower, upper = counts.index[best_idx : best_idx + 2]
    return (
        gains[best_idx],
        (upper - lower) / values.std(),
        Condition(values.name, comparison, float(lower + upper) / 2),
    )


def _prune_rule(
    rule: tuple[Condition, ...], features: pd.DataFrame, is_target: pd.Series
) -> tuple[Condition, ...]:
    """Return the shortest best-scoring prefix of ``rule`` on the pruning set, or ``()`` if no score is positive."""

    def score_prefix(length: int) -> tuple[float, int]:
        covered_labels = is_target[_coverage_mask(rule[:length], features)]
        return (
            2 * covered_labels.sum() - len(covered_labels)
            if len(covered_labels)
            else 0.5
        ), -length

    best_length = max(range(1, len(rule) + 1), key=score_prefix, default=0)
    return rule[:best_length] if score_prefix(best_length)[0] > 0 else ()
