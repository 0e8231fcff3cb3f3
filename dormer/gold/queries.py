"""Star schema jobs over an export directory. Each writes to `output`, or to scratch if unset."""

from pyspark.sql import DataFrame, SparkSession

from dormer import defaults
from dormer.gold.build import (
    build_star,
    upsert_star,
    deduplicate_star,
    replace_dimension,
)
from dormer.gold.dimensions import (
    DATE,
    LOCATION,
    PROPERTY,
    Dimension,
    build_dimension,
    extend_dimension,
)
from dormer.gold.star import Star
from dormer.sources.exports import read_silver
from dormer.sources.warehouse import layer_at


def dim_property(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the property dimension."""
    return _rebuild_dimension(spark, data_dir, PROPERTY, output)


def dim_location(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the location dimension, which may have high cardinality."""
    return _rebuild_dimension(spark, data_dir, LOCATION, output)


def dim_date(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the date dimension from listing dates and their calendar parts."""
    return _rebuild_dimension(spark, data_dir, DATE, output)


def fact_listing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the three dimensions and the fact table from silver, and return the fact table."""
    return build_star(read_silver(spark, data_dir), layer_at(spark, output)).fact


def dim_location_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add new locations from silver to the published dimension, preserving existing keys."""
    existing_df = Star.exported(spark, data_dir).members(LOCATION)
    extended_df = extend_dimension(read_silver(spark, data_dir), LOCATION, existing_df)
    return replace_dimension(extended_df, LOCATION, layer_at(spark, output))


def gold_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.ARCHIVE_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Upsert silver into the star schema, preserving keys and recomputing ages as of `year`."""
    star = Star.exported(spark, data_dir)
    silver = read_silver(spark, data_dir)
    return upsert_star(star, silver, layer_at(spark, output), year).fact


def gold_repair_members(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate dimension members, remap foreign keys and drop duplicate fact rows."""
    return deduplicate_star(
        Star.exported(spark, data_dir), layer_at(spark, output)
    ).fact


def _rebuild_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, output: str | None
) -> DataFrame:
    members = build_dimension(read_silver(spark, data_dir), dimension)
    return replace_dimension(members, dimension, layer_at(spark, output))
