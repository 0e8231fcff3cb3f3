"""Build the silver table from bronze, as a full refresh or an upsert."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import schemas
from dormer.functions import listing
from dormer.functions.parsing import date_format
from dormer.operators.lookup import lookup
from dormer.operators.repeats import split_unique_keys
from dormer.operators.series import build_validity_periods
from dormer.operators.sizing import has_small_inputs
from dormer.silver.dedup import drop_null_ids, get_latest_versions, deduplicate_per_load
from dormer.silver.fills import (
    FillRule,
    build_fill_rules,
    listing_date,
    with_groups,
    with_statistics,
)
from dormer.sources.layer import Layer

SILVER_TABLE = "silver_listings"
HISTORY_TABLE = "listing_history"


def clean(
    bronze: DataFrame,
    year: int,
    *,
    canonical_types: bool = False,
    country_by_vote: bool = False,
) -> DataFrame:
    """Return one cleaned row per listing, with its age in `year` and its price per square metre.

    Deduplication runs before imputation, so only the retained rows are parsed and joined. It is
    the only full-row shuffle as long as the statistics tables can be broadcast. For large inputs,
    listings that appear only once skip that shuffle and are cleaned in their input partitions.
    """
    fill_rules = build_fill_rules(vote_on_country=country_by_vote)
    unique_rows, rows_to_dedup = None, bronze
    if not has_small_inputs(bronze):
        unique_rows, rows_to_dedup = split_unique_keys(
            drop_null_ids(bronze), "listing_id"
        )
    cleaned = _clean_rows(
        get_latest_versions(rows_to_dedup),
        bronze,
        year,
        fill_rules,
        canonical_types,
        unique_rows,
    )
    return cleaned.selectExpr(*schemas.SILVER.names)


def clean_history(bronze: DataFrame, year: int) -> DataFrame:
    """Build the SCD Type 2 history of cleaned listings, with version_no, valid_from and valid_to.

    A load creates a new version only if it changes a cleaned column. `valid_to` is exclusive, and
    the rows where it is null match the output of `clean`.
    """
    snapshots = _clean_rows(
        deduplicate_per_load(bronze),
        bronze,
        year,
        build_fill_rules(),
        canonical_types=False,
    )
    value = F.struct(*schemas.SILVER.names).alias("value")
    series = snapshots.select(
        F.expr("listing_id AS key"), F.expr("load_timestamp AS time"), value
    )
    periods = build_validity_periods(series, long_series=not has_small_inputs(bronze))
    return periods.select("value.*", "version_no", "valid_from", "valid_to")


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of a history table, including loads up to `timestamp`."""
    has_started, has_ended = (
        F.col(name) <= F.lit(timestamp) for name in ("valid_from", "valid_to")
    )
    return history.filter(has_started & ~has_ended.eqNullSafe(True)).selectExpr(
        *schemas.SILVER.names
    )


def with_measures(listings: DataFrame, year: int) -> DataFrame:
    """Add or refresh the two derived columns, property_age and price_per_m2."""
    return listings.withColumns(
        {
            "property_age": listing.property_age("year_built", year),
            "price_per_m2": listing.price_per_m2("price", "surface_m2"),
        }
    )


def apply_fills(bronze: DataFrame, fill_rules: Sequence[FillRule]) -> DataFrame:
    """Return listing_id and the imputed columns for every raw row with an id, keeping duplicates."""
    imputed_columns = (rule.value().alias(rule.column) for rule in fill_rules)
    return _prepare_fill_inputs(bronze, fill_rules).select(
        "listing_id", *imputed_columns
    )


def trace_fill(bronze: DataFrame, rule: FillRule, **extra_columns: str) -> DataFrame:
    """Apply one fill rule to every raw row with an id and report the `source` of each value.

    `extra_columns` maps output aliases to raw or group columns to include in the result.
    """
    return _prepare_fill_inputs(bronze, [rule]).select(
        "listing_id",
        *(F.expr(f"{column} AS {alias}") for alias, column in extra_columns.items()),
        rule.value().alias(rule.column),
        rule.source().alias("source"),
    )


def trace_dates(bronze: DataFrame) -> DataFrame:
    """Run `trace_fill` on the listing date and report the `date_format` of each parsed value."""
    dates = trace_fill(bronze, listing_date(), raw_date="listing_date")
    format_name = F.when(F.col("source") == "given", date_format("raw_date")).otherwise(
        F.col("source")
    )
    return dates.withColumn("date_format", format_name).drop("source")


def upsert(existing: DataFrame, incoming: DataFrame, layer: Layer) -> DataFrame:
    """Upsert `incoming`, which must have one row per id, into `existing` and publish the result.

    An incoming row replaces all existing rows with the same id. The stored table's `action` column
    records whether each row was 'inserted', 'updated' or 'kept'.
    """
    existing = existing.selectExpr(*schemas.SILVER.names)
    existing_ids = (
        existing.select("listing_id").distinct().withColumn("action", F.lit("updated"))
    )
    # Both sides have one row per id, so this join has no hot key.
    upserts = incoming.join(existing_ids, "listing_id", "left").fillna(
        {"action": "inserted"}
    )
    with layer.release() as release:
        upserted_ids = release.replace(SILVER_TABLE, upserts).select("listing_id")
        unchanged = lookup(existing, upserted_ids, ["listing_id"], "left_anti")
        release.append(SILVER_TABLE, unchanged.withColumn("action", F.lit("kept")))
        return release.read(SILVER_TABLE)


def _clean_rows(
    deduplicated: DataFrame,
    bronze: DataFrame,
    year: int,
    fill_rules: Sequence[FillRule],
    canonical_types: bool,
    unique_rows: DataFrame | None = None,
) -> DataFrame:
    add_groups = partial(with_groups, canonical_types=canonical_types)
    more_rows = None if unique_rows is None else add_groups(unique_rows)
    enriched = with_statistics(
        add_groups(deduplicated),
        fill_rules,
        add_groups(bronze),
        costly_rows=True,
        more_rows=more_rows,
    )
    imputed = enriched.withColumns(
        {
            "property_type": listing.standard_type("property_type"),
            "city": F.trim("city"),
            **{rule.column: rule.value() for rule in fill_rules},
        }
    )
    return with_measures(imputed, year)


def _prepare_fill_inputs(
    bronze: DataFrame, fill_rules: Sequence[FillRule]
) -> DataFrame:
    population = with_groups(bronze)
    return with_statistics(drop_null_ids(population), fill_rules, population)
