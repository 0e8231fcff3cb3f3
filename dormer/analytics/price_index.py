"""A quarterly price index adjusted for changes in the mix of cities.

Log price per square metre is fitted by least squares with city and quarter fixed effects. Demeaning
within each city eliminates the city effects, however many there are, and leaves one equation per
quarter, solved by the conjugate gradient method. With few quarters, one scan of a materialized
per-city table yields the whole coefficient matrix; otherwise each iteration needs its own scan.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.functions.constants import constant, create_literal_df
from dormer.sources.scratch import materialize

# Up to this many quarters, building the coefficient matrix is cheaper than one scan per iteration.
_QUARTERS_IN_ONE_SCAN = 64

# The solver has converged when no quarter's log-price correction exceeds this value.
_TOLERANCE = 1e-11

# Exact arithmetic needs at most one iteration per quarter; rounding can require several times that.
_ITERATIONS_PER_QUARTER = 20

_RESULT_SCHEMA = "year int, quarter int, listings bigint, price_index double"

type Vector = np.ndarray


def compute_quarterly_index(silver: DataFrame) -> DataFrame:
    """Return `listings` and `price_index` per quarter, with the earliest quarter as base 100.

    The index is null for quarters not connected to the base quarter by a chain of shared cities.
    """
    cities = materialize(_build_city_histories(silver))
    equations = sorted(_build_normal_equations(cities).collect())
    if not equations:
        return create_literal_df(silver.sparkSession, [], _RESULT_SCHEMA)
    periods, listing_counts, excess, weight, earliest_neighbour = map(
        np.array, zip(*equations)
    )

    if len(periods) <= _QUARTERS_IN_ONE_SCAN:
        matvec = (
            np.diag(listing_counts) - _compute_overlap_matrix(cities, periods)
        ).dot
    else:
        matvec = partial(_predict_excess, cities, periods)
    connected = _expand_connected_quarters(matvec, earliest_neighbour == periods[0])
    effects = _solve_conjugate_gradient(matvec, excess * connected, weight * connected)
    index = np.where(connected, 100 * np.exp(effects - effects[0]), None)
    rows = zip(
        *(
            column.tolist()
            for column in (periods // 4, periods % 4 + 1, listing_counts, index)
        )
    )
    return create_literal_df(silver.sparkSession, rows, _RESULT_SCHEMA)


def _build_city_histories(silver: DataFrame) -> DataFrame:
    """Return one row per city with an array of quarterly stats, bounded by the number of quarters."""
    valid_listings = silver.filter(
        "city IS NOT NULL AND listing_date IS NOT NULL AND price_per_m2 > 0"
    )
    period = F.expr("year(listing_date) * 4 + quarter(listing_date) - 1 AS period")
    quarterly_stats = valid_listings.groupBy("city", period).agg(
        F.expr("count(*) AS size"), F.expr("avg(ln(price_per_m2)) AS level")
    )
    cities = quarterly_stats.groupBy("city").agg(
        F.expr("collect_list(struct(period, size, level)) AS cells"),
        F.expr("sum(size) AS city_size"),
        F.expr("sum(size * level) / sum(size) AS city_level"),
        F.expr("min(period) AS city_start"),
    )
    return cities.drop("city")


def _build_normal_equations(cities: DataFrame) -> DataFrame:
    """Return each quarter's `excess` (sum of city-demeaned log prices) and diagonal `weight`."""
    quarterly_stats = cities.selectExpr("*", "inline(cells)")
    return quarterly_stats.groupBy("period").agg(
        F.expr("sum(size) AS listings"),
        F.expr("sum(size * (level - city_level)) AS excess"),
        F.expr("sum(size * (1 - size / city_size)) AS weight"),
        F.expr("min(city_start) AS oldest_neighbour"),
    )


def _compute_overlap_matrix(cities: DataFrame, periods: Vector) -> np.ndarray:
    """Return a matrix whose (i, j) entry is effect j's weight in the city means of quarter i's rows."""
    with_sizes = cities.selectExpr(
        "*", "map_from_arrays(cells.period, cells.size) AS sizes"
    )
    overlap_exprs = (
        F.expr(f"sum(size / city_size * coalesce(sizes[{period}], 0))")
        for period in periods
    )
    sums = (
        with_sizes.selectExpr("*", "inline(cells)")
        .groupBy("period")
        .agg(*overlap_exprs)
    )
    return np.array([overlaps for _, *overlaps in sorted(sums.collect())])


def _predict_excess(cities: DataFrame, periods: Vector, effects: Vector) -> Vector:
    """Return each quarter's predicted excess for the given quarter effects."""
    first_period = periods[0]
    effects_by_offset = np.zeros(periods[-1] - first_period + 1)
    effects_by_offset[periods - first_period] = effects
    weighted_sum_expr = f"aggregate(cells, 0D, (sum, c) -> sum + c.size * effects[c.period - {first_period}])"
    sums = (
        cities.withColumn(
            "effects", constant(effects_by_offset.tolist(), "array<double>")
        )
        .selectExpr("*", f"{weighted_sum_expr} / city_size AS city_effect")
        .selectExpr("*", "inline(cells)")
        .groupBy("period")
        .agg(F.expr(f"sum(size * (effects[period - {first_period}] - city_effect))"))
    )
    return np.array([excess for _, excess in sorted(sums.collect())])


def _expand_connected_quarters(
    matvec: Callable[[Vector], Vector], connected: Vector
) -> Vector:
    """Expand a mask of quarters to its connected component.

    Outside the mask, `matvec(mask)` is negative exactly for quarters that share a city with it.
    """
    while not connected.all():
        expanded = connected | (matvec(connected.astype(float)) < 0)
        if np.array_equal(expanded, connected):
            break
        connected = expanded
    return connected


def _solve_conjugate_gradient(
    matvec: Callable[[Vector], Vector], rhs: Vector, diagonal: Vector
) -> Vector:
    """Solve `matvec(effects) = rhs` by conjugate gradient, with `diagonal` as the preconditioner."""
    effects = direction = np.zeros_like(rhs)
    if not diagonal.any():
        return effects
    residual, rho = rhs, np.inf
    for _ in range(_ITERATIONS_PER_QUARTER * len(rhs)):
        # The residual must sum to zero for the system to be solvable, so remove rounding drift.
        residual = residual - diagonal * residual.sum() / diagonal.sum()
        correction = np.divide(
            residual, diagonal, out=np.zeros_like(residual), where=diagonal > 0
        )
        if np.abs(correction).max() <= _TOLERANCE:
            return effects
        prev_rho, rho = rho, residual @ correction
        direction = correction + direction * rho / prev_rho
        matvec_direction = matvec(direction)
        step_size = rho / (direction @ matvec_direction)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec_direction
    raise ArithmeticError("the price index did not converge")
