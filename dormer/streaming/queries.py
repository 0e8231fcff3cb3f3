"""Streaming jobs over the bronze table of an export folder.

Each job processes new files and returns its result table. With `output`, it resumes from its last
checkpoint; otherwise it starts from the beginning in temporary storage.
"""

from pyspark.sql import DataFrame, SparkSession

from dormer import schemas
from dormer.sources.exports import read_silver, stream_bronze
from dormer.sources.warehouse import layer_at
from dormer.streaming import current, monitors


def stream_latest_listings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update and return the table of each listing's latest raw version."""
    layer = layer_at(spark, output)
    current.track_listings(stream_bronze(spark, data_dir), layer)
    return current.current_listings(layer)


def stream_city_prices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each city's listing count and mean price, deduplicating resent listings."""
    layer = layer_at(spark, output)
    current.track_city_prices(stream_bronze(spark, data_dir), layer)
    return current.city_prices(layer)


def stream_load_quality(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the daily counts of missing ids and invalid surfaces, prices and dates."""
    layer = layer_at(spark, output)
    monitors.track_defects(stream_bronze(spark, data_dir), layer)
    return layer.read(monitors.DEFECTS_TABLE, missing=schemas.LOAD_DEFECTS)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag incoming listings whose price per m² is far from their city's median in silver."""
    layer = layer_at(spark, output)
    baselines_df = monitors.compute_price_baselines(read_silver(spark, data_dir))
    monitors.emit_price_alerts(stream_bronze(spark, data_dir), baselines_df, layer)
    return layer.read(monitors.ALERTS_TABLE, missing=schemas.PRICE_ALERTS)
