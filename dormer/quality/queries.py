"""Data quality jobs for an export directory. Tables are written to `output` or scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from dormer import defaults, schemas
from dormer.gold.star import Star
from dormer.quality import bronze_profile, integrity, silver_profile, suite
from dormer.quality.suite import SILVER_SUITE
from dormer.sources.exports import read_bronze, read_silver
from dormer.sources.warehouse import layer_at


def silver_test_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    must_pass: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Run the 23 tests declared for silver and return one result row per test.

    The overall status is logged. If `must_pass` is set, any failure also raises `SuiteFailed`,
    after all tests have run and the results are stored.
    """
    result = suite.run_suite(
        read_silver(spark, data_dir), SILVER_SUITE, layer_at(spark, output)
    )
    if must_pass and not result.passed:
        raise suite.SuiteFailed(f"{result.failed} data tests failed")
    return result.results


def dq_unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver values outside the accepted lists, to help extend a list or fix a source."""
    return suite.find_unaccepted_values(
        read_silver(spark, data_dir), SILVER_SUITE
    ).drop("test_name")


def dq_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split silver into passing and quarantined rows, and return one row per failure."""
    failed_df = suite.quarantine(
        read_silver(spark, data_dir), SILVER_SUITE, layer_at(spark, output)
    )
    return failed_df.selectExpr("listing_id", "inline(failures)")


def dq_measure_coherence(
    spark: SparkSession, data_dir: str, *, year: int = defaults.ARCHIVE_YEAR
) -> DataFrame:
    """Find silver property ages and prices per m2 that are inconsistent with their inputs."""
    return silver_profile.find_inconsistent_measures(read_silver(spark, data_dir), year)


def dq_silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's row, ID, duplicate and null counts, minimum price and maximum surface."""
    return silver_profile.compute_summary_metrics(read_silver(spark, data_dir))


def dq_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the fact table and its dimensions."""
    return integrity.key_integrity(Star.exported(spark, data_dir))


def dq_dimension_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension has unique members and unique keys."""
    return integrity.dimension_validity(Star.exported(spark, data_dir))


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze, silver and gold to detect missing or duplicated listings."""
    bronze = read_bronze(spark, data_dir)
    silver = read_silver(spark, data_dir)
    return integrity.reconcile_layers(
        bronze, silver, Star.exported(spark, data_dir).fact
    )


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in bronze, distinguishing exact duplicates from conflicting versions."""
    return bronze_profile.find_duplicate_ids(read_bronze(spark, data_dir))


def dq_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values and cardinality of each source column before cleaning."""
    return bronze_profile.profile_missing_values(
        read_bronze(spark, data_dir), schemas.DELIVERED_FIELDS
    )


def dq_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze values rejected by the plausibility rules, per property type."""
    return bronze_profile.outliers_by_type(read_bronze(spark, data_dir))


def dq_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze values with spellings that differ only in case or surrounding spaces."""
    bronze = read_bronze(spark, data_dir)
    return bronze_profile.find_spelling_variants(
        bronze, bronze_profile.FREE_TEXT_COLUMNS
    )


def dq_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country mismatches for known cities, which cleaning does not correct."""
    return bronze_profile.country_conflicts(read_bronze(spark, data_dir))


def dq_unreadable_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and date formats that cleaning cannot parse, with their row counts."""
    return bronze_profile.find_unparseable_formats(read_bronze(spark, data_dir))
