"""Queries for the price page: prices by location, price distribution and trends over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.dashboard import figures
from dormer.functions.numbers import floor_to_bin
from dormer.gold.star import Star
from dormer.operators.medians import compute_medians
from dormer.operators.stacking import named_grouping_sets

PRICE_BIN_WIDTH = 50_000

_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def mean_by_country(star: Star) -> DataFrame:
    """Compute the mean price per country, overall and by property type."""
    totals_df = star.having("price").totals(["property_type", "country"], ["price"])
    return figures.aggregate_overall_and_by_slicer(
        totals_df,
        ["country"],
        figures.build_rollup_aggregates(figures.PRICE),
        scope="type",
        slicer="property_type",
    )


def mean_by_city(star: Star) -> DataFrame:
    """Compute the mean price per city name, regardless of country."""
    return figures.summarize(star.having("price"), ["city"], figures.PRICE)


def mean_by_quarter(star: Star) -> DataFrame:
    """Compute the listing count and mean price per calendar quarter."""
    return figures.summarize(star, ["year", "quarter"], figures.PRICE)


def distribution(star: Star, width: int = PRICE_BIN_WIDTH) -> DataFrame:
    """Compute the count and share of listings per price bin."""
    return figures.histogram(star, "price", width)


def median_per_m2(star: Star) -> DataFrame:
    """Compute the exact median price per square metre, overall and per country."""
    listings_df = figures.union_with_scope(
        {
            "country": star.listings("country", "price_per_m2"),
            figures.OVERALL_SCOPE: star.listings("price_per_m2"),
        }
    )
    medians_df = compute_medians(listings_df, ["scope", "country"], "price_per_m2")
    # Use a global aggregate so the overall row exists even when there are no listings.
    overall_df = medians_df.filter("scope != 'country'").selectExpr(
        f"'{figures.OVERALL_SCOPE}'", "NULL", "coalesce(max(count), 0)", "max(median)"
    )
    combined_df = medians_df.filter("scope = 'country'").union(overall_df)
    return combined_df.toDF("scope", "country", "listings", "median_price_per_m2")


def quantiles_per_m2(star: Star, relative_error: float = 0.001) -> DataFrame:
    """Compute five approximate quantiles of the price per square metre, overall and per country.

    Each quantile is an input value with a rank error of at most `relative_error` times the group
    size. Each task emits one sketch per country, so the shuffle size does not grow with the number
    of distinct prices.
    """
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    percentile_expr = f"percentile_approx(price_per_m2, array({probabilities}), {round(1 / relative_error)})"
    aggregates = [
        F.expr("count(*) AS listings"),
        F.expr(f"{percentile_expr} AS quantiles"),
    ]
    by_country_df = (
        _select_non_null_measure(star, "price_per_m2", "country")
        .groupBy("country")
        .agg(*aggregates)
    )
    overall_df = _select_non_null_measure(star, "price_per_m2").agg(*aggregates)
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    combined_df = figures.union_with_scope(
        {"country": by_country_df, figures.OVERALL_SCOPE: overall_df}
    )
    return combined_df.selectExpr("scope", "country", "listings", *quantile_exprs)


def dearest_cities(star: Star, top: int = 10, min_listings: int = 5) -> DataFrame:
    """Return the `top` cities in each country by exact median price per square metre."""
    listings_df = star.listings("country", "city", "price_per_m2").dropna()
    city_medians_df = compute_medians(listings_df, ["country", "city"], "price_per_m2")
    ranked_df = city_medians_df.filter(f"count >= {min_listings:d}").selectExpr(
        "country",
        "row_number() OVER (PARTITION BY country ORDER BY median DESC, city) AS position",
        "city",
        "count AS listings",
        "median AS median_price_per_m2",
    )
    return ranked_df.filter(f"position <= {top:d}")


def monthly_city_trend(star: Star) -> DataFrame:
    """Compute monthly price per square metre by city, with a 12-month rolling mean and YoY ratio.

    The windows run over monthly aggregates, so each city's partition has at most one row per month.
    """
    group_columns = ["city", "year", "month"]
    totals_df = star.having("price_per_m2", above=0).totals(
        group_columns, ["price_per_m2"]
    )
    monthly_df = totals_df.dropna().withColumnRenamed("price_per_m2_sum", "total")
    window_prefix = "PARTITION BY city ORDER BY bigint(year) * 12 + month RANGE BETWEEN"
    rolling_window = f"OVER ({window_prefix} 11 PRECEDING AND CURRENT ROW)"
    prior_year_window = f"OVER ({window_prefix} 12 PRECEDING AND 12 PRECEDING)"
    return monthly_df.selectExpr(
        "city",
        "year",
        "month",
        "listings",
        "total / listings AS avg_price_per_m2",
        f"sum(total) {rolling_window} / sum(listings) {rolling_window} AS avg_12_months",
        f"try_divide(total / listings, max(total / listings) {prior_year_window}) AS year_ratio",
    )


def whole_page(star: Star) -> DataFrame:
    """Return the data for all five visuals as `visual`, `label`, `listings` and `value`.

    The four sum-based visuals are rolled up from shared partial aggregates. The median uses a
    separate scan.
    """
    grouping_sets = {
        "country": ["country"],
        "city": ["city"],
        "trend": ["year", "quarter"],
        "histogram": ["bin"],
        "median_m2": [],
    }
    group_columns = ["country", "city", "year", "quarter"]
    totals_df = star.having("price").totals(
        group_columns, ["price"], bin=floor_to_bin("price", PRICE_BIN_WIDTH)
    )
    visuals_df = named_grouping_sets(
        totals_df,
        grouping_sets,
        "visual",
        *figures.build_rollup_aggregates({"mean": "price"}),
    )
    median_df = compute_medians(
        _select_non_null_measure(star, "price", "price_per_m2"), [], "price_per_m2"
    ).select("median")

    quarter_label = "concat(string(year), '-Q', string(quarter))"
    overall_label = f"IF(visual = 'median_m2', '{figures.OVERALL_SCOPE}', NULL)"
    # Only the histogram bins share a window partition; every other row is in its own partition.
    share_expr = "listings / sum(listings) OVER (PARTITION BY visual, country, city, year, quarter)"
    value_expr = f"CASE visual WHEN 'histogram' THEN {share_expr} WHEN 'median_m2' THEN median ELSE mean END"
    return visuals_df.withColumn("median", median_df.scalar()).selectExpr(
        "visual",
        f"coalesce(country, city, {quarter_label}, string(bin), {overall_label}) AS label",
        "listings",
        f"{value_expr} AS value",
    )


def _select_non_null_measure(star: Star, measure: str, *attributes: str) -> DataFrame:
    return star.listings(measure, *attributes).filter(F.isnotnull(measure))
