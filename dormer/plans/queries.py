"""Cross-layer jobs that start from the bronze table in an export directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dormer import defaults
from dormer.gold.star import Star
from dormer.plans.lineage import trace_deliveries
from dormer.plans.published import build_data_dictionary
from dormer.plans.rebuild import preview_city_table, rebuild
from dormer.sources.exports import read_bronze, read_export
from dormer.sources.warehouse import Warehouse, register_views

# Keys and attributes of each dimension, selected with the prices to verify the rebuilt star joins.
_KEYS = ("listing_id", "date_key", "location_key", "property_key")
_ATTRIBUTES = (
    "country",
    "city",
    "neighborhood",
    "property_type",
    "condition",
    "year",
    "quarter",
)


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RUN_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Rebuild silver and gold, and return denormalized listings from the new star schema."""
    warehouse = Warehouse.at(spark, output) if output else Warehouse.temporary(spark)
    rebuild(read_bronze(spark, data_dir), warehouse, year)
    return Star.published(warehouse.gold).listings(
        *_KEYS, *_ATTRIBUTES, "price", "price_per_m2"
    )


def city_summary_from_raw(
    spark: SparkSession, data_dir: str, *, year: int = defaults.RUN_YEAR
) -> DataFrame:
    """Build the dashboard's city summary end to end, from bronze through silver and gold."""
    return preview_city_table(read_bronze(spark, data_dir), year)


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RUN_YEAR,
    output: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Rebuild and publish silver and gold with descriptions, and return their data dictionary.

    The schemas are `<prefix>silver` and `<prefix>gold`. For a temporary warehouse, the prefix
    defaults to 'scratch_' to avoid overwriting the views of a persistent one.
    """
    warehouse = Warehouse.at(spark, output) if output else Warehouse.temporary(spark)
    rebuild(read_bronze(spark, data_dir), warehouse, year)
    prefix = prefix or ("" if output else "scratch_")
    register_views(warehouse.silver, f"{prefix}silver")
    register_views(warehouse.gold, f"{prefix}gold")
    return build_data_dictionary(spark, f"{prefix}silver", f"{prefix}gold")


def delivery_lineage(
    spark: SparkSession, data_dir: str, *, load_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Count each file's lines that reach silver or are dropped, by reason; flag duplicate files."""
    lines_df = read_export(spark, data_dir, "listing_files")
    return trace_deliveries(lines_df, read_bronze(spark, data_dir), load_time)
