"""Change detection for time series, including series too long for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormer.operators.lookup import lookup
from dormer.operators.ordering import range_partition
from dormer.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "key",
    "time",
    "previous_time",
    "previous_value",
    "value",
    "change_no",
)


def detect_value_changes(df: DataFrame, *, long_series: bool) -> DataFrame:
    """Return rows whose `value` differs from the previous row by `time` for the same `key`.

    `df` must have one row per key and time. The result adds `previous_time`, `previous_value` and
    `change_no`, which numbers each key's changes from 1. With `long_series`, a key's rows are spread
    over as many partitions as needed, at the cost of two materializations.
    """
    if not long_series:
        return _detect_changes_by_group(df, ["key"]).select(*_OUTPUT_COLUMNS)

    changes_df = materialize(
        _detect_changes_by_group(_partition_with_overlap(df), ["key", "slice"])
    )
    running_total = F.sum("count").over(Window.partitionBy("key").orderBy("slice"))
    offsets_df = (
        changes_df.groupBy("key", "slice")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    joined_df = changes_df.join(offsets_df, ["key", "slice"])
    return joined_df.withColumn("change_no", F.expr("int(before + change_no)")).select(
        *_OUTPUT_COLUMNS
    )


def build_validity_periods(df: DataFrame, *, long_series: bool) -> DataFrame:
    """Build SCD Type 2 rows per key, with `value`, `version_no`, `valid_from` and `valid_to`.

    Each run of equal values (compared null-safely) forms a period that ends when the next begins;
    the last has a null `valid_to`. See `detect_value_changes` for the input and `long_series`.
    """
    if not long_series:
        return _build_periods_by_group(df.withColumn("lead_in", F.lit(False)), ["key"])

    periods_df = materialize(
        _build_periods_by_group(_partition_with_overlap(df), ["key", "slice"])
    )
    partition_stats_df = periods_df.groupBy("key", "slice").agg(
        F.expr("count(*) AS versions"), F.expr("min(valid_from) AS begins")
    )
    window_sql = "OVER (PARTITION BY key ORDER BY slice)"
    offset_sql = f"sum(versions) {window_sql} - versions"
    next_start_sql = f"lead(begins) {window_sql}"
    boundaries_df = partition_stats_df.selectExpr(
        "key", "slice", f"{offset_sql} AS before", f"{next_start_sql} AS ends"
    )
    # Only the few keys that span partitions need their version numbers and end times adjusted.
    boundaries_df = materialize(boundaries_df.filter("before > 0 OR ends IS NOT NULL"))
    return lookup(periods_df, boundaries_df, ["key", "slice"]).selectExpr(
        "key",
        "value",
        "int(coalesce(before, 0) + version_no) AS version_no",
        "valid_from",
        "coalesce(valid_to, ends) AS valid_to",
    )


def _partition_with_overlap(df: DataFrame) -> DataFrame:
    """Range-partition the series, copying each partition's last row to the next as a `lead_in`."""
    partitioned_df = range_partition(df, ["key", "time"]).select(
        "key", "time", "value", "slice"
    )
    last_rows_df = partitioned_df.groupBy("slice").agg(
        F.expr("max(struct(key, time, value)) AS point")
    )
    overlap_df = last_rows_df.selectExpr(
        "point.*", "slice + 1 AS slice", "true AS lead_in"
    )
    return partitioned_df.withColumn("lead_in", F.lit(False)).unionByName(overlap_df)


def _build_periods_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    window_sql = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY time)"
    is_unchanged = f"row_number() {window_sql} > 1 AND value <=> lag(value) {window_sql} AS continues"
    period_starts_df = df.selectExpr("*", is_unchanged).filter(
        "NOT (lead_in OR continues)"
    )
    return period_starts_df.selectExpr(
        *group_cols,
        "value",
        f"row_number() {window_sql} AS version_no",
        "time AS valid_from",
        f"lead(time) {window_sql} AS valid_to",
    )


def _detect_changes_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("time")
    lag_cols = {
        f"previous_{name}": F.lag(name).over(window) for name in ("time", "value")
    }
    changes_df = df.withColumns(lag_cols).filter("value != previous_value")
    return changes_df.withColumn("change_no", F.row_number().over(window))
