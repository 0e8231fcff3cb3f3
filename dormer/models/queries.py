"""Model-based imputation, city name resolution and segmentation over an export directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dormer import defaults
from dormer.models import city_names, joint, predictions, segments
from dormer.silver.build import clean
from dormer.sources.exports import read_bronze, read_silver


def learned_price_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = defaults.RECENT_SINCE
) -> DataFrame:
    """Predict each raw row's price from its location and features, improving on mean imputation."""
    return predictions.predict_prices(read_bronze(spark, data_dir), held_out_from)


def learned_energy_rating_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out_from: datetime = defaults.RECENT_SINCE
) -> DataFrame:
    """Predict each raw row's energy rating from its age, heating, condition and type."""
    return predictions.predict_energy_ratings(
        read_bronze(spark, data_dir), held_out_from
    )


def joint_imputation(
    spark: SparkSession, data_dir: str, *, year: int = defaults.RUN_YEAR
) -> DataFrame:
    """Impute each raw row's missing surface, rooms, bathrooms, year and price from other fields."""
    return joint.impute_multivariate(read_bronze(spark, data_dir), year)


def city_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw city spelling to its canonical name."""
    return city_names.resolve_city_names(read_bronze(spark, data_dir))


def silver_resolved_cities(
    spark: SparkSession, data_dir: str, *, year: int = defaults.RUN_YEAR
) -> DataFrame:
    """Build silver from resolved city names so misspelt cities get a country and imputed values."""
    return clean(city_names.with_resolved_cities(read_bronze(spark, data_dir)), year)


def market_segments(spark: SparkSession, data_dir: str, *, count: int = 6) -> DataFrame:
    """Segment listings by price level, size and age, for use as an additional dashboard filter."""
    return segments.assign_segments(read_silver(spark, data_dir), count)
