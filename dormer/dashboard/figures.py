"""Shared aggregations for dashboard visuals: counts, means, shares and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.functions.numbers import floor_to_bin
from dormer.gold.star import Star
from dormer.operators.stacking import union_all

# The `scope` value for rows aggregated without a slicer.
OVERALL_SCOPE = "all"

# Common means, as mappings from output column to source column.
PRICE = {"avg_price": "price"}
PRICE_AND_SURFACE = {**PRICE, "avg_surface_m2": "surface_m2"}
CITY_MEANS = {**PRICE_AND_SURFACE, "avg_price_per_m2": "price_per_m2"}


def summarize(
    star: Star, group_cols: Sequence[str], means: Mapping[str, str]
) -> DataFrame:
    """Return the `listings` count and the requested means per group. Means ignore nulls."""
    mean_exprs = (
        f"try_divide({column}_sum, {column}_count) AS {alias}"
        for alias, column in means.items()
    )
    return star.totals(group_cols, means.values()).selectExpr(
        *group_cols, "listings", *mean_exprs
    )


def build_rollup_aggregates(means: Mapping[str, str]) -> list[Column]:
    """Build aggregates that roll up `Star.totals` into listing counts and means at a coarser grain.

    Rolling up totals reads each listing once, whereas grouping sets would duplicate it per set.
    """
    mean_exprs = (
        f"try_divide(sum({column}_sum), sum({column}_count)) AS {alias}"
        for alias, column in means.items()
    )
    return [F.expr("coalesce(sum(listings), 0) AS listings"), *map(F.expr, mean_exprs)]


def aggregate_overall_and_by_slicer(
    totals: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    *,
    scope: str,
    slicer: str,
) -> DataFrame:
    """Aggregate by `group_cols`, both overall and for each value of the `slicer` column."""
    overall = totals.groupBy(*group_cols).agg(*aggregates)
    sliced = totals.groupBy(slicer, *group_cols).agg(*aggregates)
    return union_with_scope({scope: sliced, OVERALL_SCOPE: overall})


def union_with_scope(dfs_by_scope: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's key as a `scope` column."""
    return union_all(
        df.selectExpr(f"'{scope}' AS scope", "*") for scope, df in dfs_by_scope.items()
    )


def split(star: Star, group_col: str) -> DataFrame:
    """Return the `listings` count and `share` of the total for each value of `group_col`."""
    return with_share(star.totals([group_col]))


def with_share(counts: DataFrame) -> DataFrame:
    """Add each row's `share` of all `listings`. The total reuses the shuffle that computes `counts`."""
    total = counts.agg(F.sum("listings")).scalar()
    return counts.withColumn("share", F.try_divide("listings", total))


def histogram(star: Star, column: str, bin_width: int) -> DataFrame:
    """Return the count and share of non-null values per equal-width bin, omitting empty bins."""
    return with_share(
        star.having(column).totals([], bin_start=floor_to_bin(column, bin_width))
    )


def with_parking_counts(totals: DataFrame) -> DataFrame:
    """Add the `has_parking` measure to totals grouped by parking. Unknown counts as no parking."""
    parking_sum_expr = "IF(parking = 'YES', listings, 0) AS has_parking_sum"
    return totals.selectExpr("*", parking_sum_expr, "listings AS has_parking_count")
