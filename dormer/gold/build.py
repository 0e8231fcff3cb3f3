"""Jobs that write the star schema: full rebuild, upsert and deduplication.

Each job publishes its four tables in a single release, so readers always see consistent fact and
dimension tables.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import schemas
from dormer.functions.listing import property_age
from dormer.gold.dimensions import (
    DIMENSIONS,
    Dimension,
    build_dimension,
    find_new_members,
)
from dormer.gold.star import FACT_TABLE, Star
from dormer.operators.concurrency import run_in_parallel
from dormer.operators.lookup import lookup, lookup_all
from dormer.operators.sizing import measure_in_parallel, materialize_unless_small
from dormer.sources.layer import Layer, Release


def build_star(silver: DataFrame, gold: Layer) -> Star:
    """Rebuild the four gold tables. `silver` is read several times, so materialise it first."""
    with gold.release() as release:
        return write_star(silver, release)


def write_star(silver: DataFrame, release: Release) -> Star:
    """Like `build_star`, but write to an existing release that may include other tables."""
    members = _write_dimensions(
        release, lambda dimension: build_dimension(silver, dimension)
    )
    release.replace(FACT_TABLE, build_fact(silver, members))
    return Star(release.read)


def replace_dimension(
    members: DataFrame, dimension: Dimension, gold: Layer
) -> DataFrame:
    """Replace one dimension. If facts are published, existing keys must map to the same members."""
    columns = [dimension.key, *dimension.attributes]
    with gold.release() as release:
        existing_df = release.read(dimension.table, missing=members.schema).select(
            columns
        )
        written_df = release.replace(dimension.table, members)
        if (
            FACT_TABLE in release.tables
            and not existing_df.subtract(written_df[columns]).isEmpty()
        ):
            raise ValueError(
                f"the new {dimension.table} would mislabel facts; rebuild the star"
            )
    return written_df


def build_fact(silver: DataFrame, members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Build one fact row per silver row. A foreign key is null if any of its attributes is null."""
    key_lookups = {
        d.attributes: members[d].selectExpr(d.key, *d.attributes) for d in DIMENSIONS
    }
    measure_in_parallel(key_lookups.values())
    return lookup_all(silver, key_lookups).selectExpr(*schemas.FACT_LISTING.names)


def upsert_star(
    star: Star, silver: DataFrame, gold: Layer, year: int | None = None
) -> Star:
    """Upsert silver rows into a star schema by listing ID, preserving existing surrogate keys.

    New dimension members get new keys, and duplicate members resolve to their smallest key. If
    `star` and `silver` were built in different years, pass `year` to recompute all property ages
    as of that year.
    """

    def append_new_members(dimension: Dimension) -> DataFrame:
        existing_df = star.members(dimension).selectExpr(
            dimension.key, *dimension.columns
        )
        return existing_df.union(find_new_members(silver, dimension, existing_df))

    with gold.release() as release:
        members = _write_dimensions(release, append_new_members)
        key_lookups = {
            d: materialize_unless_small(_get_min_keys(members[d], d, d.attributes))
            for d in DIMENSIONS
        }
        incoming_ids_df = materialize_unless_small(
            silver.select("listing_id").distinct()
        )
        fact_df = star.fact.selectExpr(*schemas.FACT_LISTING.names)
        unchanged_df = lookup(fact_df, incoming_ids_df, ["listing_id"], "left_anti")
        merged_df = unchanged_df.union(build_fact(silver, key_lookups))
        if year is not None:
            merged_df = merged_df.withColumn(
                "property_age", property_age("year_built", year)
            )
        release.replace(FACT_TABLE, merged_df)
    return Star(release.read)


def deduplicate_star(star: Star, gold: Layer) -> Star:
    """Deduplicate dimension members, keeping the smallest key, and republish the star schema.

    A fact table joined to duplicate members has one row per listing and matching key. Once the
    foreign keys are remapped, those rows are identical and are merged into one, with the original
    row count in `merged_rows`.
    """
    with gold.release() as release:
        key_mappings = run_in_parallel(
            gold.spark, partial(_deduplicate_dimension, star, release), DIMENSIONS
        )
        fact_df = star.fact
        for dimension, key_mapping_df in zip(DIMENSIONS, key_mappings):
            fact_df = lookup(
                fact_df, key_mapping_df, [dimension.key], profile=star.fact
            )
            fact_df = fact_df.withColumn(
                dimension.key, F.coalesce("kept_key", dimension.key)
            )
            fact_df = fact_df.drop("kept_key")
        deduplicated_df = fact_df.groupBy(*schemas.FACT_LISTING.names).agg(
            F.expr("count(*) AS merged_rows")
        )
        release.replace(FACT_TABLE, deduplicated_df)
    return Star(release.read)


def _write_dimensions(
    release: Release, build_members: Callable[[Dimension], DataFrame]
) -> dict[Dimension, DataFrame]:
    """Replace the three dimensions in parallel and return the written tables."""
    written_dfs = run_in_parallel(
        release.layer.spark,
        lambda d: release.replace(d.table, build_members(d)),
        DIMENSIONS,
    )
    return dict(zip(DIMENSIONS, written_dfs))


def _get_min_keys(
    members: DataFrame, dimension: Dimension, group_columns: tuple[str, ...]
) -> DataFrame:
    min_keys_df = members.groupBy(*group_columns).agg(
        F.expr(f"min({dimension.key}) AS {dimension.key}")
    )
    return min_keys_df.selectExpr(dimension.key, *group_columns)


def _deduplicate_dimension(
    star: Star, release: Release, dimension: Dimension
) -> DataFrame:
    """Write the deduplicated dimension and return a mapping from dropped keys to `kept_key`."""
    members = star.members(dimension)
    deduplicated_df = release.replace(
        dimension.table, _get_min_keys(members, dimension, dimension.columns)
    )
    deduplicated_df = deduplicated_df.withColumnRenamed(dimension.key, "kept_key")
    key_mapping_df = lookup(
        members, deduplicated_df, dimension.columns, "inner", null_safe=True
    )
    return materialize_unless_small(
        key_mapping_df.filter(f"{dimension.key} != kept_key").select(
            dimension.key, "kept_key"
        )
    )
