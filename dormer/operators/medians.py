"""Exact medians for groups of any size.

Spark's built-in median holds all of a group's distinct values in one task, so it is only used for
inputs known to be small. Otherwise each scan builds a bounded histogram per group to locate the
median bin, and the next scan refines only that bin. Two scans are usually enough, and the raw
values are never sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.operators.lookup import lookup
from dormer.operators.sizing import has_small_inputs, materialize_unless_small
from dormer.operators.stacking import union_all
from dormer.sources.scratch import materialize

# The first scan uses logarithmic bins. Fine bins distinguish all counts and calendar years.
_BINS_PER_DOUBLING = 32
_FINE_BINS_PER_DOUBLING = 4096

# Number of equal-width bins that the next scan splits a median bin into.
_PARTS = 65_536


def compute_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *,
    few_values: bool = False,
) -> DataFrame:
    """Return `group_cols`, the value `count` and the `median` of each group with a non-null value.

    For an even count, the median is the mean of the two middle values. `few_values` hints that the
    column has low cardinality, as room counts do; if the hint is correct, one scan is enough.
    """
    values_df = df.selectExpr(
        *group_cols, f"double(`{value_col}`) AS value", "1L AS size"
    )
    values_df = values_df.filter("value IS NOT NULL")
    counts_df = values_df.groupBy(*group_cols, "value").agg(F.expr("count(*) AS size"))
    if has_small_inputs(df):
        median = F.expr("percentile(value, 0.5, size) AS median")
        return (
            counts_df.groupBy(*group_cols)
            .agg(F.expr("sum(size) AS count"), median)
            .filter("count > 0")
        )

    # Nonzero doubles exceed 2 ** -1100 in magnitude, so the offset separates bins of opposite sign.
    scale = _FINE_BINS_PER_DOUBLING if few_values else _BINS_PER_DOUBLING
    log_bin_sql = f"sign(value) * floor((log2(abs(value)) + 1100) * {scale})"
    bins_df = _build_histogram(
        counts_df if few_values else values_df, group_cols, log_bin_sql
    ).selectExpr(
        "*",
        f"sum(size) OVER ({_partition_by_clause(group_cols)}) AS count",
        "0L AS skipped",
    )
    results = []
    while True:
        median_bins_df = materialize(_find_median_bins(bins_df, group_cols))
        results.append(
            median_bins_df.filter("median IS NOT NULL").select(
                *group_cols, "count", "median"
            )
        )
        unresolved_df = median_bins_df.filter("median IS NULL").drop("median")
        if unresolved_df.isEmpty():
            return union_all(results)
        joined_df = lookup(
            values_df,
            materialize_unless_small(unresolved_df),
            group_cols,
            "inner",
            null_safe=True,
        )
        candidates_df = joined_df.filter("value BETWEEN low AND high")
        linear_bin_sql = f"floor((value - low) / (high - low) * {_PARTS})"
        bins_df = _build_histogram(
            candidates_df, [*group_cols, "count", "skipped"], linear_bin_sql
        )


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bin_sql: str
) -> DataFrame:
    return values_df.groupBy(*group_cols, F.expr(f"{bin_sql} AS bin")).agg(
        F.expr("sum(size) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


def _find_median_bins(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the range of each group's one or two median bins and the count `skipped` below it.

    `median` is set only if the midpoint falls between two bins or in a bin of identical values.
    """
    offset_sql = f"skipped + sum(size) OVER ({_partition_by_clause(group_cols)} ORDER BY low) - size AS before"
    median_bins_df = bins_df.selectExpr("*", offset_sql).filter(
        "count BETWEEN 2 * before AND 2 * (before + size)"
    )
    is_resolved = "count(*) = 2 OR min(low) = max(high)"
    return median_bins_df.groupBy(*group_cols, "count").agg(
        F.expr(f"IF({is_resolved}, min(high) / 2 + max(low) / 2, NULL) AS median"),
        F.expr("min(before) AS skipped"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
    )


def _partition_by_clause(group_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
