"""Asking-price change history, which is lost when listings are deduplicated by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.functions.parsing import parse_valid_price
from dormer.operators.series import detect_value_changes
from dormer.operators.sizing import has_small_inputs
from dormer.silver.dedup import drop_null_ids

# A listing has at most one price per load, so up to this many loads its history fits in one task.
_LOADS_PER_TASK = 100_000


def price_changes(bronze: DataFrame) -> DataFrame:
    """Return each load in which a listing's lowest valid price differs from its previous one."""
    raw_prices = drop_null_ids(bronze).selectExpr(
        "listing_id AS key", "load_timestamp AS time", "price"
    )
    prices = raw_prices.groupBy("key", "time").agg(
        F.min(parse_valid_price("price")).alias("value")
    )
    changes = detect_value_changes(
        prices.filter("value IS NOT NULL"), long_series=_has_many_loads(bronze)
    )
    return changes.selectExpr(
        "key AS listing_id",
        "time AS changed_at",
        "previous_time AS previous_at",
        "previous_value AS old_price",
        "value AS new_price",
        "change_no",
    )


def _has_many_loads(bronze: DataFrame) -> bool:
    if has_small_inputs(bronze):
        return False
    (load_count,) = bronze.agg(F.approx_count_distinct("load_timestamp")).first()
    return load_count > _LOADS_PER_TASK
