"""Deduplicate bronze to one raw row per listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import schemas

_DEDUP_ORDER = ", ".join(
    ["load_timestamp DESC", *(f"{name} NULLS LAST" for name in schemas.LISTING_FIELDS)]
)


def drop_null_ids(bronze: DataFrame) -> DataFrame:
    """Drop rows with a null listing id."""
    return bronze.filter("listing_id IS NOT NULL")


def get_latest_versions(bronze: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each listing's most recently loaded row, unchanged. Rows without an id are dropped.

    Ties within a load are broken by ascending field values, so the result does not depend on input
    order. Any remaining ties are broken the same way by the `tie_breakers` columns.

    Spark applies the rank filter both before and after the shuffle, so even a heavily duplicated
    listing shuffles at most one row per input partition.
    """
    return _deduplicate(bronze, "listing_id", *tie_breakers)


def deduplicate_per_load(bronze: DataFrame) -> DataFrame:
    """Keep one row per listing and load, using the same ordering as `get_latest_versions`."""
    return _deduplicate(bronze, "listing_id, load_timestamp")


def get_latest_versions_with_counts(bronze: DataFrame) -> DataFrame:
    """Return the same rows as `get_latest_versions`, plus each listing's raw `row_count`.

    A windowed count would prevent the rank filter from dropping rows before the shuffle. The latest
    row is instead selected with min(struct) in the same aggregation: one scan and one shuffle.
    """
    sort_keys = (f"isnull({name}), {name}" for name in schemas.LISTING_FIELDS)
    latest_row_sql = f"min(struct(-unix_micros(load_timestamp), {', '.join(sort_keys)}, load_timestamp))"
    grouped = drop_null_ids(bronze).groupBy("listing_id")
    aggregated = grouped.agg(
        F.expr(f"{latest_row_sql} AS winner"), F.expr("count(*) AS row_count")
    )
    latest_columns = (
        f"winner.{name}" for name in (*schemas.LISTING_FIELDS, "load_timestamp")
    )
    return aggregated.select("listing_id", *latest_columns, "row_count")


def _deduplicate(bronze: DataFrame, partition_by: str, *tie_breakers: str) -> DataFrame:
    order_by = ", ".join(
        [_DEDUP_ORDER, *(f"{name} NULLS LAST" for name in tie_breakers)]
    )
    rank_sql = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _rank"
    )
    return (
        drop_null_ids(bronze)
        .selectExpr("*", rank_sql)
        .filter("_rank = 1")
        .drop("_rank")
    )
