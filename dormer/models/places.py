"""Hierarchical location price effects that handle high-cardinality and sparse locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.operators.lookup import lookup
from dormer.operators.stacking import named_grouping_sets
from dormer.sources.scratch import materialize_partitions

# Prior weight, in pseudo-observations, for shrinking a location's mean toward its parent's.
_PRIOR_ROWS = 1.5


def with_location_effect(
    df: DataFrame, value_col: str, hierarchy: Sequence[Sequence[str]], *, limit: float
) -> DataFrame:
    """Add `place_effect`, the smoothed mean of non-null `value_col` values in the row's location.

    `hierarchy` lists the key columns of each location level, from coarsest to finest. Locations
    with few observations are shrunk toward their parent's effect, and the top level toward zero.
    Values are clipped to [-limit, limit] to reduce the impact of order-of-magnitude price errors.
    """
    location_cols = list(dict.fromkeys(column for keys in hierarchy for column in keys))
    leaf_stats = df.groupBy(*location_cols).agg(
        F.expr(f"count({value_col}) AS evidence"),
        F.expr(f"sum(sign({value_col}) * least(abs({value_col}), {limit})) AS total"),
    )
    level_stats = named_grouping_sets(
        leaf_stats.filter("evidence > 0"),
        dict(enumerate(hierarchy)),
        "part",
        F.expr("sum(evidence) AS evidence"),
        F.expr("sum(total) AS total"),
    )

    smoothed = f"(total + {_PRIOR_ROWS}D * place_effect) / (evidence + {_PRIOR_ROWS}D)"
    result = df.selectExpr("*", "0D AS place_effect")
    for keys, stats in zip(
        hierarchy, materialize_partitions(level_stats, "part", len(hierarchy))
    ):
        result = lookup(
            result, stats.selectExpr(*keys, "evidence", "total"), keys, profile=df
        )
        result = result.withColumn(
            "place_effect", F.expr(f"coalesce({smoothed}, place_effect)")
        )
        result = result.drop("evidence", "total")
    return result
