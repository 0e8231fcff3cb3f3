"""Additive least-squares model with one effect per factor level, fitted in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.functions.constants import constant

# Ridge penalty, in pseudo-observations. Shrinks effects toward zero, so unseen levels have none.
_PRIOR_ROWS = 1.0


@dataclass(frozen=True)
class Factor:
    """A categorical feature whose level is given by a SQL `formula`, clamped to [0, `highest`]."""

    formula: str
    highest: int

    @property
    def level(self) -> str:
        """SQL expression for a row's level, or 0 where the formula is null."""
        return f"int(least(greatest({self.formula}, 0), {self.highest}))"

    def crossed(self, other: "Factor") -> "Factor":
        """Return the interaction of two factors, with one level per combination of their levels."""
        n_levels = other.highest + 1
        return Factor(
            f"{self.level} * {n_levels} + {other.level}",
            (self.highest + 1) * n_levels - 1,
        )


def fit_additive(
    df: DataFrame, target: str, factors: Sequence[Factor], default: float
) -> Column:
    """Fit the model on rows with a non-null target and return the prediction expression.

    Rows with the same levels are aggregated into one weighted row, so the factors' cardinality
    bounds the data collected to the driver. Predicts `default` if there are no training rows.
    """
    aggregates = [F.count(target), F.zeroifnull(F.sum(target))]
    group_stats = df.groupBy(*(F.expr(factor.level) for factor in factors)).agg(
        *aggregates
    )
    *levels, weights, sums = (
        column.to_numpy() for column in group_stats.toArrow().columns
    )
    if not weights.any():
        return F.lit(default)

    mean = sums.sum() / weights.sum()
    one_hot_blocks = [
        np.eye(factor.highest + 1)[level] for factor, level in zip(factors, levels)
    ]
    design = np.hstack(one_hot_blocks)
    gram = (design.T * weights) @ design + _PRIOR_ROWS * np.eye(design.shape[1])
    coefficients = np.linalg.solve(gram, design.T @ (sums - mean * weights))

    factor_effects = np.split(
        coefficients, np.cumsum([factor.highest + 1 for factor in factors])
    )
    effect_cols = (
        F.get(constant(effect.tolist(), "array<double>"), F.expr(factor.level))
        for factor, effect in zip(factors, factor_effects)
    )
    return reduce(add, effect_cols, F.lit(float(mean)))
