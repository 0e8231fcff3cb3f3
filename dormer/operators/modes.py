"""Modes (most frequent values) for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_modes(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's mode, ignoring nulls. See `modes_from_counts` for the output columns."""
    return modes_from_counts(
        df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count(),
        group_cols,
        value_col,
    )


def modes_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's mode from a frequency table with one `count` row per group and value.

    Returns `group_cols`, the `mode` (ties go to the smallest value), its frequency (`votes`), the
    group's total count (`total_votes`) and distinct count (`candidates`), and a `tied` flag. Partial
    aggregation runs before the shuffle, so a group may have any number of distinct values.
    """
    agg_df = counts_df.groupBy(*group_cols).agg(
        F.expr(f"min(struct(-count AS rank, `{value_col}` AS mode)) AS smallest"),
        F.expr(f"max(struct(count AS votes, `{value_col}` AS mode)) AS largest"),
        F.expr("sum(count) AS total_votes"),
        F.expr("count(*) AS candidates"),
    )
    return agg_df.selectExpr(
        *group_cols,
        "smallest.mode",
        "largest.votes",
        "total_votes",
        "candidates",
        "smallest.mode != largest.mode AS tied",
    )
