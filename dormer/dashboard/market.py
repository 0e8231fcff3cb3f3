"""Market overview page, including its headline metrics for every filter combination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.dashboard import figures
from dormer.gold.star import Star

SLICER_SUMMARY_TABLE = "slicer_summary"

# Dashboard filter columns, keyed by the flag that marks the filter as set in a summary row.
_SLICERS = {
    "by_country": "country",
    "by_type": "property_type",
    "by_condition": "condition",
}


def headline_figures(star: Star) -> DataFrame:
    """Return the listing count, mean price and mean surface area, overall and per country."""
    means = figures.PRICE_AND_SURFACE
    totals = star.totals(["country"], means.values())
    return figures.aggregate_overall_and_by_slicer(
        totals,
        [],
        figures.build_rollup_aggregates(means),
        scope="country",
        slicer="country",
    )


def country_split(star: Star) -> DataFrame:
    """Return the count and share of listings per country."""
    return figures.split(star, "country")


def type_split(star: Star) -> DataFrame:
    """Return the count and share of listings per property type, overall and within each country."""
    counts = star.totals(["country", "property_type"])
    by_type = counts.groupBy("property_type").agg(*figures.build_rollup_aggregates({}))
    by_country = counts.selectExpr(
        "*", "listings / sum(listings) OVER (PARTITION BY country) AS share"
    )
    return figures.union_with_scope(
        {"country": by_country, figures.OVERALL_SCOPE: figures.with_share(by_type)}
    )


def slicer_summary(star: Star) -> DataFrame:
    """Return the headline metrics for every combination of country, type and condition filters.

    A flag per filter distinguishes an unset filter from a filter on a null value.
    """
    measures = {**figures.CITY_MEANS, "avg_age": "property_age"}
    means = {**measures, "parking_share": "has_parking"}
    grouping_flags = (
        F.expr(f"grouping({column}) = 0 AS {flag}") for flag, column in _SLICERS.items()
    )
    by_parking = star.totals([*_SLICERS.values(), "parking"], measures.values())
    totals = figures.with_parking_counts(by_parking)
    cube = totals.cube(*_SLICERS.values()).agg(
        *grouping_flags, *figures.build_rollup_aggregates(means)
    )
    return cube.selectExpr(*_SLICERS, *_SLICERS.values(), "listings", *means)
