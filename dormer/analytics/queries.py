"""Market analytics queries over an export folder."""

from pyspark.sql import DataFrame, SparkSession

from dormer.analytics import estimates, outliers, price_history, price_index, relistings
from dormer.sources.exports import read_bronze, read_silver


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a listing's asking price across loads."""
    return price_history.price_changes(read_bronze(spark, data_dir))


def relisted_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of listing ids that refer to the same property."""
    return relistings.find_relisting_groups(read_bronze(spark, data_dir))


def iterative_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's price per square metre after iteratively removing all outliers."""
    return outliers.sigma_clip_by_city(read_silver(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index adjusted for each quarter's mix of cities."""
    return price_index.compute_quarterly_index(read_silver(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and location counts in bronze, per load month and overall."""
    return estimates.estimate_distinct_by_month(read_bronze(spark, data_dir))


def approx_busiest_neighborhoods(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the neighborhoods with the most raw rows without counting every location."""
    return estimates.find_frequent_locations(read_bronze(spark, data_dir), min_share)
