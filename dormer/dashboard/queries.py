"""Dashboard queries over the star schema in an export directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dormer.dashboard import features, market, prices
from dormer.gold.star import Star
from dormer.sources.warehouse import layer_at


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count, mean price and mean surface area, overall and per country."""
    return market.headline_figures(Star.exported(spark, data_dir))


def listings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of listings by country."""
    return market.country_split(Star.exported(spark, data_dir))


def listings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of listings by property type, overall and per country."""
    return market.type_split(Star.exported(spark, data_dir))


def dashboard_slicer_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Precompute and publish the KPIs for every combination of slicer values."""
    summary_df = market.slicer_summary(Star.exported(spark, data_dir))
    return layer_at(spark, output).replace(market.SLICER_SUMMARY_TABLE, summary_df)


def avg_price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean asking price per country, overall and by property type."""
    return prices.mean_by_country(Star.exported(spark, data_dir))


def avg_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean asking price per city."""
    return prices.mean_by_city(Star.exported(spark, data_dir))


def median_price_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median price per square metre, overall and per country."""
    return prices.median_per_m2(Star.exported(spark, data_dir))


def approx_price_m2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the price per square metre, overall and per country."""
    return prices.quantiles_per_m2(Star.exported(spark, data_dir))


def price_histogram(
    spark: SparkSession, data_dir: str, *, width: int = prices.PRICE_BIN_WIDTH
) -> DataFrame:
    """Return a histogram of asking prices."""
    return prices.distribution(Star.exported(spark, data_dir), width)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and mean price per quarter."""
    return prices.mean_by_quarter(Star.exported(spark, data_dir))


def price_page_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    min_price: float = 100_000,
    max_price: float = 750_000,
    property_types: Sequence[str] = ("apartment", "house"),
) -> DataFrame:
    """Return data for all five price page visuals, filtered by price range and property type."""
    star = Star.exported(spark, data_dir).between("price", min_price, max_price)
    return prices.whole_page(star.among("property_type", property_types))


def top_cities_by_price_m2(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the most expensive cities in each country by median price per square metre."""
    return prices.dearest_cities(Star.exported(spark, data_dir), top)


def city_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly price per square metre by city, with a 12-month rolling mean and YoY ratio."""
    return prices.monthly_city_trend(Star.exported(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city, overall and by condition.

    Includes the listing count and the mean price, surface area and price per square metre.
    """
    return features.city_table(Star.exported(spark, data_dir))


def surface_histogram(
    spark: SparkSession, data_dir: str, *, width: int = features.SURFACE_BIN_WIDTH
) -> DataFrame:
    """Return a histogram of surface areas."""
    return features.surface_distribution(Star.exported(spark, data_dir), width)


def energy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of listings by energy class."""
    return features.rating_split(Star.exported(spark, data_dir))


def avg_property_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean property age, overall and by property type."""
    return features.mean_age(Star.exported(spark, data_dir))


def parking_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of listings with parking, overall and by condition."""
    return features.share_with_parking(Star.exported(spark, data_dir))
