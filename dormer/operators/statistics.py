"""Compute many group statistics together, with one column-pruned scan per kind of statistic."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.operators.medians import compute_medians
from dormer.operators.modes import compute_modes
from dormer.operators.stacking import stack, union_all
from dormer.sources.scratch import materialize_partitions

type Grouping = tuple[str, ...]


class StatisticKind(StrEnum):
    MEAN = "mean"
    MEDIAN = "median"
    MODE = "mode"


@dataclass(frozen=True, eq=False)
class Statistic:
    """A numeric mean or median, or a string mode, computed per group of the `by` columns."""

    name: str
    kind: StatisticKind
    value: Column
    by: Grouping = ()


def compute_group_statistics(
    df: DataFrame, statistics: Sequence[Statistic]
) -> dict[Grouping, DataFrame]:
    """Return a DataFrame per grouping, with its group columns and one column per statistic.

    Null values are ignored, while null keys form their own group. Multiple groupings share one
    computation, which is eagerly materialized to avoid recomputing it.
    """
    if len(statistics) <= 1:
        return {
            statistic.by: _compute_single_statistic(df, statistic)
            for statistic in statistics
        }

    groupings = list(dict.fromkeys(statistic.by for statistic in statistics))
    stats_df = _compute_combined_statistics(df, statistics, groupings)
    partitions = (
        [stats_df]
        if len(groupings) == 1
        else materialize_partitions(stats_df, "part", len(groupings))
    )
    return {
        group_cols: partition_df.selectExpr(
            *group_cols, *(s.name for s in statistics if s.by == group_cols)
        )
        for group_cols, partition_df in zip(groupings, partitions)
    }


def _compute_single_statistic(df: DataFrame, statistic: Statistic) -> DataFrame:
    stats_df = _compute(
        statistic.kind, df.withColumn("value", statistic.value), statistic.by
    )
    return stats_df.withColumnRenamed(statistic.kind.value, statistic.name)


def _compute_combined_statistics(
    df: DataFrame, statistics: Sequence[Statistic], groupings: list[Grouping]
) -> DataFrame:
    """Return one row per group and one column per statistic; `part` is the grouping's index."""
    stats_by_index = dict(enumerate(statistics))
    df = df.withColumns({statistic.name: statistic.value for statistic in statistics})
    results = []
    for kind in StatisticKind:
        if stats_of_kind := {
            index: s for index, s in stats_by_index.items() if s.kind is kind
        }:
            group_cols = ["number", *_group_columns(stats_of_kind.values())]
            results.append(
                _compute(kind, _stack_statistic_inputs(df, stats_of_kind), group_cols)
            )

    grouping_ids_sql = ", ".join(
        str(groupings.index(statistic.by)) for statistic in statistics
    )
    pivot_exprs = (
        f"max({s.kind}) FILTER (WHERE number = {i}) AS {s.name}"
        for i, s in stats_by_index.items()
    )
    combined_df = union_all(results).selectExpr(
        "*", f"array({grouping_ids_sql})[number] AS part"
    )
    return combined_df.groupBy("part", *_group_columns(statistics)).agg(
        *map(F.expr, pivot_exprs)
    )


def _stack_statistic_inputs(
    df: DataFrame, statistics: Mapping[int, Statistic]
) -> DataFrame:
    """Unpivot to one row per input row and statistic, setting unused group columns to null."""
    columns = _group_columns(statistics.values())
    row_exprs = (
        [
            str(index),
            s.name,
            *(column if column in s.by else "NULL" for column in columns),
        ]
        for index, s in statistics.items()
    )
    return df.selectExpr(stack(row_exprs, ["number", "value", *columns]))


def _compute(
    kind: StatisticKind, df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the `value` column by `group_cols`, naming the result column after `kind`."""
    if kind is StatisticKind.MEAN:
        return df.groupBy(*group_cols).agg(F.expr("avg(value) AS mean"))
    if kind is StatisticKind.MODE:
        return compute_modes(df, group_cols, "value").selectExpr(*group_cols, "mode")
    return compute_medians(df, group_cols, "value", few_values=True).selectExpr(
        *group_cols, "median"
    )


def _group_columns(statistics: Iterable[Statistic]) -> list[str]:
    return list(
        dict.fromkeys(column for statistic in statistics for column in statistic.by)
    )
