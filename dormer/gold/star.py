"""Query interface for the star schema: filters facts and joins dimension attributes on demand."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormer import schemas
from dormer.gold.dimensions import DIMENSIONS, Dimension
from dormer.operators.lookup import lookup
from dormer.operators.sizing import is_small, measure_in_parallel
from dormer.sources.exports import read_export
from dormer.sources.layer import Layer

FACT_TABLE = "fact_listing"

_EXPORT_NAMES = {
    FACT_TABLE: "mart_fact",
    **{d.table: f"mart_{d.name}" for d in DIMENSIONS},
}

_PARTIAL_AGGREGATES = ("sum", "count")

# Maps each attribute to its dimension. Columns already in the fact table need no lookup.
_DIMENSION_BY_COLUMN = {
    column: dimension
    for dimension in DIMENSIONS
    for column in dimension.columns
    if column not in schemas.FACT_LISTING.names
}


@dataclass(frozen=True)
class Star:
    """A view of the four gold tables. `read` loads one by name; `filters` is keyed by column."""

    read: Callable[[str], DataFrame]
    filters: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def exported(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load the star schema from an export directory."""
        return cls(
            cache(lambda table: read_export(spark, data_dir, _EXPORT_NAMES[table]))
        )

    @classmethod
    def published(cls, gold: Layer) -> Self:
        """Load a snapshot of the layer's latest release, isolated from later releases."""
        return cls(cache(gold.snapshot().read))

    @classmethod
    def in_catalog(cls, spark: SparkSession, schema_name: str) -> Self:
        """Load the star schema from the catalog views in `schema_name`."""
        return cls(cache(lambda table: spark.table(f"{schema_name}.{table}")))

    @property
    def fact(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def members(self, dimension: Dimension) -> DataFrame:
        """Read the dimension table."""
        return self.read(dimension.table)

    def among(self, column: str, values: Collection[object]) -> Self:
        """Return a copy filtered to listings where `column` is in `values`."""
        return self._filtered(column, F.col(column).isin(list(values)))

    def between(self, column: str, lower: float, upper: float) -> Self:
        """Return a copy filtered to listings where `column` is within the inclusive bounds."""
        return self._filtered(column, F.col(column).between(lower, upper))

    def having(self, column: str, above: float | None = None) -> Self:
        """Return a copy filtered to non-null `column` values, greater than `above` if given."""
        value = F.col(column)
        return self._filtered(
            column, value.isNotNull() if above is None else value > above
        )

    def listings(self, *columns: str) -> DataFrame:
        """Select fact columns and dimension attributes for the rows that match the filters.

        Only the required dimensions are joined, with column pruning and filters applied first.
        An attribute is null if the foreign key is null or unmatched.
        """
        df = fact_df = self._passing(self.fact, None)
        for key, dimension_df, how in self._joins(columns):
            df = lookup(df, dimension_df, [key], how, profile=fact_df)
        return df.selectExpr(*columns)

    def totals(
        self, group_columns: Sequence[str], measures: Iterable[str] = (), **bins: Column
    ) -> DataFrame:
        """Compute the `listings` count, `<measure>_sum` and `<measure>_count` for each group.

        Rows are grouped by `group_columns` and any `bins` computed from fact columns. Facts are
        pre-aggregated by join key before joining a dimension that is too large to broadcast, so
        only partial aggregates are shuffled and hot keys do not cause skew.
        """
        measure_exprs = {
            f"{name}_{func}": f"{func}({name})"
            for name in measures
            for func in _PARTIAL_AGGREGATES
        }
        agg_exprs = {"listings": "count(*)", **measure_exprs}
        df, deferred_joins = self._passing(self.fact, None).withColumns(bins), []
        for key, dimension_df, how in self._joins(group_columns):
            if is_small(dimension_df):
                df = lookup(df, dimension_df, [key], how)
            else:
                deferred_joins.append((key, dimension_df, how))

        def aggregate_by(columns: Iterable[str]) -> DataFrame:
            return df.groupBy(*columns).agg(
                *(F.expr(f"{expr} AS {alias}") for alias, expr in agg_exprs.items())
            )

        if deferred_joins:
            available_columns = [
                name for name in (*group_columns, *bins) if name in df.columns
            ]
            df = aggregate_by(
                dict.fromkeys(
                    [*(key for key, _, _ in deferred_joins), *available_columns]
                )
            )
            agg_exprs = {name: f"sum({name})" for name in agg_exprs}
            for key, dimension_df, how in deferred_joins:
                df = df.join(dimension_df.hint("merge"), key, how)
        return aggregate_by([*group_columns, *bins])

    def _joins(self, columns: Collection[str]) -> list[tuple[str, DataFrame, str]]:
        """Return the join key, DataFrame and join type for each dimension the query needs."""
        joins = []
        for dimension in DIMENSIONS:
            selected_columns = [
                column
                for column in columns
                if _DIMENSION_BY_COLUMN.get(column) is dimension
            ]
            has_filter = any(
                _DIMENSION_BY_COLUMN.get(column) is dimension for column in self.filters
            )
            if selected_columns or has_filter:
                dimension_df = self._passing(self.members(dimension), dimension)
                how = "inner" if has_filter else "left"
                joins.append(
                    (
                        dimension.key,
                        dimension_df.selectExpr(dimension.key, *selected_columns),
                        how,
                    )
                )
        measure_in_parallel(dimension_df for _, dimension_df, _ in joins)
        return joins

    def _filtered(self, column: str, condition: Column) -> Self:
        if column in self.filters:
            condition &= self.filters[column]
        return replace(self, filters={**self.filters, column: condition})

    def _passing(self, df: DataFrame, dimension: Dimension | None) -> DataFrame:
        for column, condition in self.filters.items():
            if _DIMENSION_BY_COLUMN.get(column) is dimension:
                df = df.filter(condition)
        return df
