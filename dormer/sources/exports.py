"""Readers for exported tables, each stored as `<name>.parquet` (one file or a folder of files)."""

from pyspark.sql import DataFrame, SparkSession

from dormer import schemas
from dormer.sources.files import UNLIMITED_FILE_AGE_OPTIONS

EXPORTED_SCHEMAS = {
    "listing_files": schemas.LISTING_FILES,
    "raw_listings": schemas.RAW_LISTINGS,
    "silver_archive": schemas.SILVER,
    "mart_fact": schemas.FACT_LISTING,
    "mart_location": schemas.DIM_LOCATION,
    "mart_property": schemas.DIM_PROPERTY,
    "mart_date": schemas.DIM_DATE,
}


def export_path(data_dir: str, table: str) -> str:
    """Return the path of an exported table."""
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(EXPORTED_SCHEMAS[table]).parquet(
        export_path(data_dir, table)
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported bronze table."""
    return read_export(spark, data_dir, "raw_listings")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported silver table."""
    return read_export(spark, data_dir, "silver_archive")


def stream_bronze(
    spark: SparkSession, data_dir: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read the exported bronze table as a file stream."""
    reader = spark.readStream.schema(schemas.RAW_LISTINGS)
    reader = reader.options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    # A literal streaming path must be a folder, whereas a glob can also match a single file.
    return reader.parquet(export_path(data_dir, "{raw_listings}"))
