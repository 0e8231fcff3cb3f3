"""Split arbitrarily large groups into ordered parts that each fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.operators.lookup import lookup
from dormer.operators.ordering import number_rows
from dormer.sources.scratch import materialize


def collect_in_parts(
    df: DataFrame, key: str, order_cols: Sequence[str], size: int
) -> DataFrame:
    """Return one row per `key` and zero-based `part`, collecting up to `size` rows into `members`.

    Members are structs of `order_cols`, sorted ascending with nulls last. Null keys form their own
    group. Groups that fit in one part are shuffled once; only larger groups are range-sorted.
    """
    df = df.select(key, *order_cols)
    large_keys_df = materialize(
        df.groupBy(key).count().filter(F.col("count") > size).select(key)
    )
    parts_df = df.withColumn("part", F.lit(0).cast("bigint"))
    if not large_keys_df.isEmpty():
        large_groups_df = lookup(df, large_keys_df, [key], "left_semi", null_safe=True)
        small_groups_df = lookup(
            parts_df, large_keys_df, [key], "left_anti", null_safe=True
        )
        parts_df = small_groups_df.unionByName(
            _assign_part_numbers(large_groups_df, key, order_cols, size)
        )

    nulls_last_keys = [
        expr for name in order_cols for expr in (F.isnull(name), F.col(name))
    ]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*nulls_last_keys)))
    members = F.transform(
        sorted_rows,
        lambda row: F.struct(*(row[name].alias(name) for name in order_cols)),
    )
    return parts_df.groupBy(key, "part").agg(members.alias("members"))


def _assign_part_numbers(
    df: DataFrame, key: str, order_cols: Sequence[str], size: int
) -> DataFrame:
    # Salt the sort key with the source partition id so identical rows can span range partitions.
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    numbered_df = number_rows(salted_df, [key, *order_cols, "_origin"], "_number")
    group_offsets_df = materialize(
        numbered_df.groupBy(key).agg(F.min("_number").alias("_first"))
    )
    joined_df = lookup(numbered_df, group_offsets_df, [key], null_safe=True)
    return joined_df.select(
        key, *order_cols, F.expr(f"(_number - _first) div {size} AS part")
    )
