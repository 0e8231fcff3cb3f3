"""Approximate profiling of bronze that avoids a full shuffle of listings or locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.functions.constants import create_literal_df
from dormer.functions.listing import normalize_location_columns
from dormer.functions.numbers import to_utc_date
from dormer.operators.stacking import with_pushdown_barrier, union_all

# 2 ** 14 registers per sketch give a standard error below 1%.
_SKETCH_PRECISION = 14

# Enough buckets per possible heavy hitter that few reach the threshold through collisions alone.
_BUCKETS_PER_HEAVY_HITTER = 16


def estimate_distinct_by_month(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and locations, per UTC load month and for 'all'."""
    location_hash = "IF(city IS NOT NULL AND neighborhood IS NOT NULL, xxhash64(city, neighborhood), NULL)"
    sketch_inputs = {
        "distinct_listings": "listing_id",
        "distinct_places": location_hash,
    }
    month = F.trunc(to_utc_date("load_timestamp"), "month").alias("month")
    by_month = bronze.withColumns(normalize_location_columns()).groupBy(month)
    sketches = by_month.agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"hll_sketch_agg({expr}, {_SKETCH_PRECISION}) AS {name}")
            for name, expr in sketch_inputs.items()
        ),
    )
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
    default_total = create_literal_df(
        bronze.sparkSession, [("all", 0)], "period string, row_count int"
    )
    periods = union_all([sketches.selectExpr(period_expr, "*"), default_total])
    merged = periods.groupBy("period").agg(
        F.expr("sum(row_count) AS row_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    # An unmerged sketch's estimate depends on insertion order. After a union, even with itself,
    # the estimate depends only on the set of values.
    estimates = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in sketch_inputs
    )
    return merged.selectExpr("period", "row_count", *estimates)


def find_frequent_locations(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return (city, neighborhood) pairs with at least `min_share` of the rows where both are set.

    The first scan counts rows in a fixed number of hash buckets. A heavy hitter must fall in a
    frequent bucket, so the second scan counts only the locations in those buckets and filters out
    the long tail before the shuffle.
    """
    num_buckets = round(_BUCKETS_PER_HEAVY_HITTER / min_share)
    bucket_expr = f"pmod(hash(city, neighborhood), {num_buckets}) AS bucket"
    locations = bronze.withColumns(normalize_location_columns()).selectExpr(
        "city", "neighborhood", bucket_expr
    )
    locations = with_pushdown_barrier(locations).dropna()

    bucket_counts = locations.groupBy("bucket").count()
    bucket_counts = bucket_counts.withColumn(
        "total_rows", bucket_counts.agg(F.sum("count")).scalar()
    )
    is_frequent = F.col("count") / F.col("total_rows") >= min_share
    # At most 1 / min_share buckets can reach the threshold, which bounds the broadcast size.
    candidates = locations.join(
        F.broadcast(bucket_counts.filter(is_frequent).drop("count")), "bucket"
    )
    heavy_hitters = (
        candidates.groupBy("city", "neighborhood", "total_rows")
        .count()
        .filter(is_frequent)
    )
    return heavy_hitters.selectExpr(
        "city", "neighborhood", "count AS estimated_rows", "total_rows"
    )
