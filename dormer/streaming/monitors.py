"""Streaming data quality monitors: daily defect counts and price outlier alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.functions import listing, parsing
from dormer.functions.numbers import to_utc_date
from dormer.operators.lookup import lookup
from dormer.operators.medians import compute_medians
from dormer.silver.dedup import drop_null_ids
from dormer.sources.layer import Layer, Release
from dormer.sources.scratch import materialize
from dormer.streaming.sink import merge_stream

DEFECTS_TABLE = "load_defects"
ALERTS_TABLE = "price_alerts"


def track_defects(raw_df: DataFrame, layer: Layer, *, every: str | None = None) -> None:
    """Maintain counts of rows and of missing or invalid values per UTC load date.

    Counts are additive, so each batch is merged into the daily totals and late rows always count.
    """
    cleaned_columns = {
        "missing_id": F.expr("listing_id"),
        "bad_surface": listing.nullify_unknown_surface("surface_m2"),
        "bad_price": parsing.parse_valid_price("price"),
        "bad_date": parsing.listing_date("listing_date"),
    }
    defects_df = raw_df.select(
        to_utc_date("load_timestamp").alias("load_day"),
        F.expr("1L AS row_count"),
        *(
            F.isnull(column).cast("bigint").alias(name)
            for name, column in cleaned_columns.items()
        ),
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ["row_count", *cleaned_columns]
    ]

    def merge_daily_counts(release: Release, batch_df: DataFrame) -> None:
        if DEFECTS_TABLE in release.tables:
            batch_df = batch_df.union(release.read(DEFECTS_TABLE))
        release.replace(DEFECTS_TABLE, batch_df.groupBy("load_day").agg(*sum_exprs))

    merge_stream(defects_df, layer, "load_defects", merge_daily_counts, every=every)


def compute_price_baselines(silver_df: DataFrame, min_listings: int = 20) -> DataFrame:
    """Return the exact median price per m² (`baseline`) of each named city with enough listings."""
    priced_df = silver_df.filter("price_per_m2 > 0 AND city != ''")
    medians_df = compute_medians(priced_df, ["city"], "price_per_m2").filter(
        f"count >= {min_listings:d}"
    )
    return medians_df.selectExpr("city", "median AS baseline")


def emit_price_alerts(
    raw_df: DataFrame,
    baselines_df: DataFrame,
    layer: Layer,
    *,
    factor: float = 4.0,
    every: str | None = None,
) -> None:
    """Append an alert for each incoming row priced `factor` times above or below its baseline."""
    # Materialize once to avoid recomputing the medians for every batch.
    baselines_df = materialize(baselines_df)
    cleaned_df = drop_null_ids(raw_df).withColumns(
        {
            "price": parsing.parse_valid_price("price"),
            "surface_m2": listing.nullify_unknown_surface("surface_m2"),
        }
    )
    prices_df = cleaned_df.select(
        "listing_id",
        "load_timestamp",
        F.expr("trim(city) AS city"),
        listing.compute_price_per_m2("price", "surface_m2").alias("price_per_m2"),
    )
    price = F.col("price_per_m2")
    baseline = F.col("baseline")
    direction = F.when(price > baseline * factor, "high").when(
        price < baseline / factor, "low"
    )

    def append_alerts(release: Release, batch_df: DataFrame) -> None:
        flagged_df = lookup(batch_df, baselines_df, ["city"], "inner").withColumn(
            "direction", direction
        )
        release.append(ALERTS_TABLE, flagged_df.filter("direction IS NOT NULL"))

    merge_stream(prices_df, layer, "price_alerts", append_alerts, every=every)
