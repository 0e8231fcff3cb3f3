"""Skew-aware many-to-one joins against lookup tables of any size with one row per key."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.operators.sizing import (
    get_broadcast_threshold,
    is_small,
    is_small_per_task,
    row_bytes,
    get_shuffle_partitions,
)
from dormer.operators.stacking import union_all
from dormer.sources.scratch import materialize

# Sample fraction for hot key detection. It affects only work distribution, never the result.
_PROFILE_FRACTION = 0.01

# The equivalent for choosing keys to broadcast, which can be far less frequent than hot keys.
_USAGE_FRACTION = 0.1

# Hot keys are salted into buckets of about a quarter of the average row count per task.
_SALT_BUCKETS_PER_TASK = 4


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` with a 'left', 'inner', 'left_semi' or 'left_anti' join.

    A small lookup table is broadcast. Otherwise both sides are shuffled and hot keys are salted
    across several tasks, replicating only those keys' lookup rows. `profile` is a cheaper DataFrame
    with a key distribution similar to `df`, used to detect hot keys. Without join keys, `lookup_df`
    must have at most one row, whose columns are added to every row.
    """
    if not on:
        return df.withColumns(
            {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
        )
    if is_small(lookup_df):
        return join_on(df, F.broadcast(lookup_df), on, how, null_safe=null_safe)

    # A shuffle hash join avoids the sort, but unlike a sort-merge join it cannot spill to disk.
    strategy = "shuffle_hash" if is_small_per_task(lookup_df) else "merge"
    hot_keys_df = _find_hot_keys(df if profile is None else profile, on)
    if not hot_keys_df.isEmpty():
        df, lookup_df = _add_salt(df, lookup_df, on, hot_keys_df)
        on = [*on, "_salt"]
    return join_on(df, lookup_df.hint(strategy), on, how, null_safe=null_safe).drop(
        "_salt"
    )


def lookup_all(
    df: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    *,
    needed: Column | None = None,
) -> DataFrame:
    """Left join each table in `lookups` on the join keys it is mapped from, minimising shuffle.

    For a large table, the most frequently matched entries are broadcast, up to the threshold. Only
    unmatched rows where `needed` is true are shuffled against the full table; other unmatched rows
    may be left with nulls. This scans `df` twice, so it should be materialized.
    """
    needed = F.lit(True) if needed is None else needed
    if large_lookups := {
        on: lookup_df
        for on, lookup_df in lookups.items()
        if on and not is_small(lookup_df)
    }:
        keys_df = df.filter(needed).select(*dict.fromkeys(chain(*large_lookups)))
        sample_df = materialize(keys_df.sample(_USAGE_FRACTION, seed=1))
        hot_entries = {
            on: _select_hot_entries(lookup_df, on, sample_df)
            for on, lookup_df in large_lookups.items()
        }
        resolved_df, unmatched_df = _split_by_broadcast_match(df, hot_entries, needed)
        _, profile_df = _split_by_broadcast_match(sample_df, hot_entries, F.lit(True))
        for on, lookup_df in large_lookups.items():
            unmatched_df = lookup(unmatched_df, lookup_df, on, profile=profile_df)
        df = union_all([resolved_df, unmatched_df])
    for on, lookup_df in lookups.items():
        if on not in large_lookups:
            df = lookup(df, lookup_df, on)
    return df


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on the named columns, keeping the left side's columns first and in order."""
    aliases = {name: f"_right_{name}" for name in on}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{name}` {operator} `{alias}`" for name, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def _select_hot_entries(
    lookup_df: DataFrame, on: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return the lookup entries that `keys_df` matches most often, up to the broadcast limit."""
    if (limit := get_broadcast_threshold(lookup_df)) <= 0:
        return lookup_df.limit(0)
    key_counts_df = keys_df.groupBy(*on).agg(F.expr("count(*) AS _uses"))
    matched_df = materialize(
        join_on(lookup_df, key_counts_df.hint("merge"), on, "inner")
    )
    # Use four frequency buckets per doubling so the driver collects at most a few hundred sizes.
    frequency_bucket = F.expr("floor(4 * log2(_uses))")
    sizes = sorted(
        matched_df.groupBy(frequency_bucket).agg(F.sum(row_bytes(lookup_df))).collect(),
        reverse=True,
    )
    running_totals = accumulate(size for _, size in sizes)
    top_buckets = [
        bucket for (bucket, _), total in zip(sizes, running_totals) if total <= limit
    ]
    return matched_df.filter(frequency_bucket.isin(top_buckets)).drop("_uses")


def _split_by_broadcast_match(
    df: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame], needed: Column
) -> tuple[DataFrame, DataFrame]:
    """Return rows resolved by broadcast joins, with lookup columns, and the rest unchanged."""
    flags = [f"_found_{index}" for index in range(len(lookups))]
    joined_df = df
    for flag, (on, lookup_df) in zip(flags, lookups.items()):
        joined_df = join_on(
            joined_df, F.broadcast(lookup_df.withColumn(flag, F.lit(True))), on, "left"
        )
    is_unresolved = needed.eqNullSafe(True) & F.expr(
        " OR ".join(f"{flag} IS NULL" for flag in flags)
    )
    return joined_df.filter(~is_unresolved).drop(*flags), joined_df.filter(
        is_unresolved
    ).select(*df.columns)


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `df` a `_salt` bucket and replicate each lookup row once per bucket."""
    # At most one hot key per shuffle partition, so this broadcast is bounded.
    df, lookup_df = (
        join_on(side, F.broadcast(hot_keys_df), on, "left", null_safe=True)
        for side in (df, lookup_df)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Salt by input partition ID. Unlike a row hash it spreads out identical rows, and unlike a
    # random number it is deterministic across task retries.
    df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_buckets))
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return df.drop("_pieces"), lookup_df.drop("_pieces")


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, with salt bucket counts."""
    counts_df = df.select(*on).sample(_PROFILE_FRACTION, seed=0).groupBy(*on).count()
    skew_ratio = (
        F.col("count")
        * get_shuffle_partitions(df)
        / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = counts_df.withColumn("_shares", skew_ratio).filter("_shares > 1")
    num_buckets = F.ceil(F.col("_shares") * _SALT_BUCKETS_PER_TASK).cast("int")
    return materialize(hot_keys_df.select(*on, num_buckets.alias("_pieces")))
