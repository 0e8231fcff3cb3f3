"""Interpretable rules learned by sequential covering, as in IREP and RIPPER (Cohen, 1995).

Each rule is grown one threshold at a time on two thirds of the still uncovered examples, then
pruned on the remaining third. The list compiles to a single CASE expression that runs in the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds[Values: (Column, pd.Series)](
        self, features: Mapping[str, Values]
    ) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds[Values: (Column, pd.Series)](
        self, features: Mapping[str, Values]
    ) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the positive class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null. Null values match no condition."""
        if not self.rules:
            return F.lit(None).cast("string")
        first, *rest = self.rules
        case_expr = F.when(first.holds(features), str(first))
        for rule in rest:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr

    def sql(self) -> str:
        """Return the SQL equivalent of `first_match`, using feature names as column names."""
        branches = "".join(f"  WHEN {rule} THEN '{rule}'\n" for rule in self.rules)
        return f"CASE\n{branches}END" if branches else "CAST(NULL AS STRING)"


def learn_decision_list(
    features: pd.DataFrame,
    labels: np.ndarray,
    pruning_mask: np.ndarray,
    *,
    min_precision: float = 0.8,
    max_rules: int = 20,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules for the positive class until the next would fall below `min_precision`.

    Precision is Laplace-smoothed with one pseudocount per class, so at 0.8 a rule needs at least
    three positive examples. Returns an empty decision list unless both classes are present.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        conditions = _grow_rule(
            features[~pruning_mask], labels[~pruning_mask], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features[pruning_mask], labels[pruning_mask])
        covered = rule.holds(features).to_numpy()
        if _compute_smoothed_precision(labels[covered]) < min_precision:
            break
        rules.append(rule)
        features, labels, pruning_mask = (
            x[~covered] for x in (features, labels, pruning_mask)
        )
    return DecisionList(tuple(rules))


def _grow_rule(
    features: pd.DataFrame, labels: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until the rule covers only positive examples."""
    conditions: list[Condition] = []
    while len(conditions) < max_conditions and labels.any() and not labels.all():
        candidates = [
            _find_best_split(name, features[name].to_numpy(), labels)
            for name in features
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_split(
    feature_name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Find a feature's split with the highest FOIL gain, plus its normalized gap as a tiebreaker."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return (0.0, 0.0), None
    positives_below = np.cumsum(np.bincount(value_indices, labels))[:-1]
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positive_counts = np.stack([positives_below, labels.sum() - positives_below])
    row_counts = np.stack([rows_below, len(values) - rows_below])
    gains = positive_counts * np.log2(
        np.maximum(positive_counts, 1) / row_counts / labels.mean()
    )
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = unique_values[split_idx : split_idx + 2].tolist()
    score = round(gains[above, split_idx], 9), (high - low) / values.std()
    return score, Condition(
        feature_name, bool(above), _choose_round_threshold(low, high)
    )


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: np.ndarray
) -> Rule:
    """Return the shortest rule prefix whose precision is within one standard error of the best."""
    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    covered_labels = {
        rule: labels[rule.holds(features).to_numpy()] for rule in prefixes
    }
    best_precision, n_examples = max(
        (_compute_smoothed_precision(y), len(y)) for y in covered_labels.values()
    )
    cutoff = best_precision - np.sqrt(
        best_precision * (1 - best_precision) / (n_examples + 2)
    )
    return next(
        rule
        for rule in prefixes
        if _compute_smoothed_precision(covered_labels[rule]) >= cutoff
    )


def _compute_smoothed_precision(labels: np.ndarray) -> float:
    return (labels.sum() + 1) / (len(labels) + 2)


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of `low` and `high`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in candidates if abs(x - midpoint) <= (high - low) / 8 and x < high),
        low,
    )
