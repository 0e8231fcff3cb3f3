"""Cleaning jobs over an export folder. Tables are written to `output`, or scratch by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dormer import defaults
from dormer.silver import audit, fills, stand_ins
from dormer.silver.build import (
    HISTORY_TABLE,
    SILVER_TABLE,
    apply_fills,
    clean,
    clean_history,
    trace_dates,
    trace_fill,
    upsert,
)
from dormer.silver.dedup import get_latest_versions_with_counts
from dormer.sources.exports import read_bronze, read_silver
from dormer.sources.warehouse import layer_at


def silver_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RUN_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the silver table from bronze: one cleaned, fully imputed row per listing."""
    silver = clean(read_bronze(spark, data_dir), year)
    return layer_at(spark, output).replace(SILVER_TABLE, silver)


def silver_canonical_types(
    spark: SparkSession, data_dir: str, *, year: int = defaults.RUN_YEAR
) -> DataFrame:
    """Build silver with 'apt' treated as 'apartment' in every plausibility rule and statistic."""
    return clean(read_bronze(spark, data_dir), year, canonical_types=True)


def listing_history(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RUN_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the history table: every cleaned version of each listing, with its validity period."""
    history = clean_history(read_bronze(spark, data_dir), year)
    return layer_at(spark, output).replace(HISTORY_TABLE, history)


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RUN_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Upsert newly cleaned listings into a silver table whose source rows are no longer available."""
    incoming = clean(read_bronze(spark, data_dir), year)
    return upsert(read_silver(spark, data_dir), incoming, layer_at(spark, output))


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's most recently loaded raw row and its row count before deduplication."""
    return get_latest_versions_with_counts(read_bronze(spark, data_dir))


def clean_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw property type spelling to its canonical name, to help spot unknown types."""
    return stand_ins.type_spellings(read_bronze(spark, data_dir))


def fill_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing countries in raw rows from the static lookup of major cities."""
    return trace_fill(read_bronze(spark, data_dir), fills.country(), city="city_group")


def fill_country_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing countries from the mode for the city, which also covers small towns."""
    return stand_ins.infer_countries_by_mode(read_bronze(spark, data_dir))


def fill_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing neighborhoods in raw rows with the mode for the city."""
    return trace_fill(
        read_bronze(spark, data_dir), fills.neighborhood(), city="city_group"
    )


def fill_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or implausible surfaces in raw rows with the mean for the property type."""
    return trace_fill(read_bronze(spark, data_dir), fills.surface())


def fill_num_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or excessive room counts in raw rows with the median for the property type."""
    return trace_fill(read_bronze(spark, data_dir), fills.rooms())


def fill_floor_year_bathrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing floors, construction years and bathroom counts in raw rows with medians."""
    median_rules = [fills.floor(), fills.year_built(), fills.build_bathrooms_rule()]
    return apply_fills(read_bronze(spark, data_dir), median_rules)


def fill_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's price, falling back to the mean if it is unparseable or too low."""
    return trace_fill(read_bronze(spark, data_dir), fills.price(), raw_price="price")


def parse_listing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's listing date and report its format, falling back to the default date."""
    return trace_dates(read_bronze(spark, data_dir))


def fill_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing conditions in raw rows based on the energy rating."""
    return trace_fill(read_bronze(spark, data_dir), fills.condition())


def fill_heating_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing heating types in raw rows with the mode for the property type."""
    return trace_fill(read_bronze(spark, data_dir), fills.heating())


def fill_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's parking to YES or NO, or use the mode for its type and size band."""
    return trace_fill(read_bronze(spark, data_dir), fills.parking())


def fill_energy_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's energy class, or use the mode for its type, period and heating."""
    return trace_fill(read_bronze(spark, data_dir), fills.energy_rating())


def neighborhood_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent neighborhood per city, with counts."""
    return stand_ins.neighborhood_votes(read_bronze(spark, data_dir))


def heating_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent heating type per property type, with counts."""
    return stand_ins.heating_votes(read_bronze(spark, data_dir))


def energy_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy rating mode per type, construction period and heating, with counts."""
    return stand_ins.energy_votes(read_bronze(spark, data_dir))


def parking_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent parking value per type and size band, with YES and NO counts."""
    return stand_ins.parking_votes(read_bronze(spark, data_dir))


def type_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill values for surface, rooms, floor and heating per property type."""
    return stand_ins.stand_ins_by_type(read_bronze(spark, data_dir))


def global_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global fallback values, computed over all of bronze."""
    return stand_ins.overall_stand_ins(read_bronze(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many silver values were observed and how many were imputed, per column."""
    return audit.compute_imputation_rates(read_bronze(spark, data_dir))


def imputation_price_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much imputing the global mean price biases each country's mean asking price."""
    return audit.price_bias(read_bronze(spark, data_dir))


def imputation_backtest(
    spark: SparkSession, data_dir: str, *, since: datetime = defaults.RECENT_SINCE
) -> DataFrame:
    """Measure each column's imputation accuracy against the values observed in recent loads."""
    return audit.backtest(read_bronze(spark, data_dir), since)


def refresh_change_report(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = defaults.RECENT_SINCE,
    year: int = defaults.RUN_YEAR,
) -> DataFrame:
    """Report how recent loads changed silver, directly or through the imputation statistics."""
    return audit.changes_since(read_bronze(spark, data_dir), since, year)
