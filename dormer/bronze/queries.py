"""Bronze jobs over the table of delivered lines in an export folder."""

from pyspark.sql import DataFrame, SparkSession

from dormer.bronze.numbers import parse_listings
from dormer.sources.deliveries import split_lines
from dormer.sources.exports import read_export


def bronze_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed delivered lines into typed rows, each with a count of unparseable numbers."""
    return parse_listings(split_lines(read_export(spark, data_dir, "listing_files")))
