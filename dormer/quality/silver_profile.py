"""Consistency checks and sign-off metrics for the silver table."""

from pyspark.sql import DataFrame

from dormer import schemas
from dormer.functions import listing
from dormer.operators.stacking import stack

# Maximum difference between a stored and a recomputed measure, to allow for rounding to cents.
_TOLERANCE = 0.01


def find_inconsistent_measures(silver: DataFrame, year: int) -> DataFrame:
    """Find derived measures whose `stored` value differs from the `expected` value for `year`."""
    expected = {
        "price_per_m2": listing.compute_price_per_m2("price", "surface_m2"),
        "property_age": listing.property_age("year_built", year),
    }
    recomputed = silver.withColumns(
        {f"expected_{name}": value for name, value in expected.items()}
    )
    exprs = ([f"'{name}'", name, f"expected_{name}"] for name in expected)
    measures = recomputed.selectExpr(
        "listing_id", stack(exprs, ["measure", "stored", "expected"])
    )
    exceeds_tolerance = f"abs(stored - expected) > {_TOLERANCE}"
    return measures.filter(f"{exceeds_tolerance} OR isnull(stored) != isnull(expected)")


def compute_summary_metrics(silver: DataFrame) -> DataFrame:
    """Return row, distinct ID, duplicate and null counts, minimum price and maximum surface."""
    null_count_expr = " + ".join(
        f"int({name} IS NULL)" for name in schemas.SILVER.names
    )
    return silver.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT listing_id) AS distinct_ids",
        "count(*) - count(DISTINCT listing_id) AS duplicate_rows",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        "min(price) AS min_price",
        "max(surface_m2) AS max_surface_m2",
    )
