"""Reshaping helpers: union DataFrames and unpivot from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.functions.text import first_match


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(row_exprs: Iterable[Sequence[str]], output_cols: Sequence[str]) -> str:
    """Build a SQL `stack` call that emits one row of `output_cols` per sequence of expressions."""
    rows = [", ".join(exprs) for exprs in row_exprs]
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({', '.join(output_cols)})"


def unpivot_column_metrics(
    wide_df: DataFrame,
    columns: Sequence[str],
    metrics: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns named `<column>_<metric>` into one row per `column_name`.

    This lets one aggregation compute metrics for many columns in a single scan.
    """
    row_exprs = (
        [f"'{name}'", *(f"{name}_{metric}" for metric in metrics)] for name in columns
    )
    return wide_df.selectExpr(*keep, stack(row_exprs, ["column_name", *metrics]))


def named_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str | int, Sequence[str]],
    label_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate over several grouping sets in one scan, storing each set's name in `label_col`."""
    columns = list(
        dict.fromkeys(
            name for group_cols in grouping_sets.values() for name in group_cols
        )
    )
    cases = (
        (
            F.expr(
                " AND ".join(
                    f"grouping({c}) = {c not in group_cols:d}" for c in columns
                )
            ),
            name,
        )
        for name, group_cols in grouping_sets.items()
    )
    grouped = df.groupingSets(list(grouping_sets.values()), *columns)
    return grouped.agg(first_match(cases).alias(label_col), *aggregates)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows through a no-op that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    evaluate text parsing twice.
    """
    return df.selectExpr("inline(array(struct(*)))")
