"""Global row numbering without sorting a large DataFrame in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.functions.constants import constant
from dormer.operators.sizing import seems_small
from dormer.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split rows that are unique on `order_by` into range partitions of similar size.

    Adds `slice` (partition ID) and `row_in_slice`, both consecutive from 0; the order is ascending
    with nulls last. Spark samples the rows to choose partition boundaries, so the result is
    materialized to keep it consistent across reads.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "row_in_slice": row_index}
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Number distinct rows consecutively, sorted by `order_by` ascending with nulls last."""
    if seems_small(df):
        sorted_df = df.repartition(1).sortWithinPartitions(
            *map(F.asc_nulls_last, order_by)
        )
        return sorted_df.select(
            (F.monotonically_increasing_id() + first).alias(output_col), "*"
        )

    partitioned_df = range_partition(df, order_by)
    # Only one count per shuffle partition is collected to the driver.
    sizes = dict(partitioned_df.groupBy("slice").count().collect())
    partition_ids = range(max(sizes, default=0))
    offsets = list(
        accumulate((sizes.get(index, 0) for index in partition_ids), initial=first)
    )
    row_number = F.get(constant(offsets, "array<bigint>"), "slice") + F.col(
        "row_in_slice"
    )
    return partitioned_df.select(row_number.alias(output_col), *df.columns)
