"""Star schema integrity checks and cross-layer reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.gold.dimensions import DIMENSIONS, Dimension
from dormer.gold.star import Star
from dormer.operators.stacking import union_all
from dormer.silver.dedup import drop_null_ids


def key_integrity(star: Star) -> DataFrame:
    """Count matched, null-key and orphaned fact rows, and unused keys, for each dimension."""
    return union_all(
        _check_referential_integrity(star, dimension) for dimension in DIMENSIONS
    )


def dimension_validity(star: Star) -> DataFrame:
    """Check that each dimension has unique members and unique keys."""
    return union_all(
        _validate_dimension(star.members(dimension), dimension)
        for dimension in DIMENSIONS
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count listings and their rows, grouped by the layers they appear in.

    `multiplied` counts listings with duplicate rows in silver or gold, where one row is expected.
    """
    layers = {"bronze": bronze, "silver": silver, "gold": fact}
    ids_df = union_all(
        drop_null_ids(df).selectExpr("listing_id", f"true AS {name}")
        for name, df in layers.items()
    )
    counts_df = ids_df.groupBy("listing_id").agg(
        *(F.expr(f"count({n}) AS {n}") for n in layers)
    )
    return counts_df.groupBy(
        *(F.expr(f"{name} > 0 AS in_{name}") for name in layers)
    ).agg(
        F.expr("count(*) AS listings"),
        *(F.expr(f"sum({name}) AS {name}_rows") for name in layers),
        F.expr("count_if(silver > 1 OR gold > 1) AS multiplied"),
    )


def _check_referential_integrity(star: Star, dimension: Dimension) -> DataFrame:
    """Compare per-key counts, avoiding a join and pre-aggregating hot keys before the shuffle."""
    fact_keys_df = star.fact.selectExpr(
        f"{dimension.key} AS key", "1 AS facts", "0 AS members"
    )
    dim_keys_df = star.members(dimension).selectExpr(dimension.key, "0", "1")
    by_key = fact_keys_df.union(dim_keys_df).groupBy("key")
    counts_df = by_key.agg(
        F.expr("sum(facts) AS facts"), F.expr("sum(members) AS members")
    )
    is_orphan = "key IS NOT NULL AND members = 0"
    return counts_df.selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{_conditional_sum_sql('facts', 'key IS NOT NULL AND members > 0')} AS matched_rows",
        f"{_conditional_sum_sql('facts', 'key IS NULL')} AS null_key_rows",
        f"{_conditional_sum_sql('facts', is_orphan)} AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
        f"{_conditional_sum_sql('members', 'key IS NULL OR facts = 0')} AS unused_keys",
        f"count_if({is_orphan}) = 0 AS passed",
    )


def _validate_dimension(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    attributes = list(dimension.attributes)
    key = dimension.key
    counts_df = dim_df.groupingSets([attributes, [key]], *attributes, key).agg(
        F.expr(f"grouping({key}) = 1 AS is_member"), F.expr("count(*) AS copies")
    )
    has_nulls = " OR ".join(f"{name} IS NULL" for name in attributes)
    return counts_df.selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{_conditional_sum_sql('copies', 'is_member')} AS row_count",
        "count_if(is_member) AS members",
        "count_if(is_member AND copies > 1) AS repeated_members",
        "count_if(NOT is_member AND copies > 1) AS repeated_keys",
        f"{_conditional_sum_sql('copies', f'is_member AND ({has_nulls})')} AS incomplete_rows",
        "count_if(copies > 1) = 0 AS passed",
    )


def _conditional_sum_sql(column: str, condition: str) -> str:
    return f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"
