"""Property features page: surface area, energy rating, age, parking and the city table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.dashboard import figures
from dormer.gold.star import Star

SURFACE_BIN_WIDTH = 25


def surface_distribution(star: Star, bin_width: int = SURFACE_BIN_WIDTH) -> DataFrame:
    """Return the count and share of listings per surface area bin."""
    return figures.histogram(star, "surface_m2", bin_width)


def rating_split(star: Star) -> DataFrame:
    """Return the count and share of listings per energy rating."""
    return figures.split(star, "energy_rating")


def mean_age(star: Star) -> DataFrame:
    """Return the mean stored property age, overall and per property type."""
    means = {"avg_age": "property_age"}
    totals = star.totals(["property_type"], means.values())
    return figures.aggregate_overall_and_by_slicer(
        totals,
        [],
        figures.build_rollup_aggregates(means),
        scope="type",
        slicer="property_type",
    )


def share_with_parking(star: Star) -> DataFrame:
    """Return the count and share of listings with parking, overall and per condition."""
    means = {"share": "has_parking"}
    totals = figures.with_parking_counts(star.totals(["condition", "parking"]))
    listing_count, share = figures.build_rollup_aggregates(means)
    parking_count = F.expr("coalesce(sum(has_parking_sum), 0) AS with_parking")
    return figures.aggregate_overall_and_by_slicer(
        totals,
        [],
        [listing_count, parking_count, share],
        scope="condition",
        slicer="condition",
    )


def city_table(star: Star) -> DataFrame:
    """Return each city's listing count and mean price, surface area and price per square metre.

    Metrics are computed overall and per condition.
    """
    means = figures.CITY_MEANS
    totals = star.totals(["condition", "city"], means.values())
    return figures.aggregate_overall_and_by_slicer(
        totals,
        ["city"],
        figures.build_rollup_aggregates(means),
        scope="condition",
        slicer="condition",
    )
