"""Entity resolution for properties listed under several ids, which deduplication by id misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.functions import listing
from dormer.functions.parsing import parse_valid_price
from dormer.operators.components import connected_components
from dormer.operators.lookup import lookup
from dormer.operators.sizing import materialize_unless_small
from dormer.operators.stacking import with_pushdown_barrier
from dormer.silver.dedup import drop_null_ids
from dormer.sources.scratch import materialize

# Rows that match on all of these columns are treated as the same property.
SIGNATURE_COLUMNS = (
    "city",
    "neighborhood",
    "surface_m2",
    "floor",
    "year_built",
    "price",
)


def find_relisting_groups(bronze: DataFrame) -> DataFrame:
    """Return ids transitively linked by matching signatures, with `group_id` and `group_size`.

    A listing has one signature per version, so a property is tracked across price changes.
    """
    members = connected_components(_build_edges(bronze)).toDF("listing_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return lookup(members, materialize_unless_small(group_sizes), ["group_id"], "inner")


def _build_edges(bronze: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same signature, keeping the edge count linear."""
    normalized_cols = {
        **listing.normalize_location_columns(),
        "surface_m2": listing.nullify_unknown_surface("surface_m2"),
        "price": parse_valid_price("price"),
    }
    normalized = (
        drop_null_ids(bronze)
        .dropna(subset=list(SIGNATURE_COLUMNS))
        .withColumns(normalized_cols)
    )
    signatures = with_pushdown_barrier(
        normalized.selectExpr("listing_id", *SIGNATURE_COLUMNS)
    ).dropna()
    signature_stats = signatures.groupBy(*SIGNATURE_COLUMNS).agg(
        F.expr("min(listing_id) AS first_id"),
        F.expr("max(listing_id) AS last_id"),
        F.expr("count(*) AS copies"),
    )
    shared_signatures = materialize(signature_stats.filter("first_id < last_id"))

    # Most shared signatures have only two rows. Only larger groups can have ids between min and max.
    intermediate_ids = lookup(
        signatures,
        materialize_unless_small(shared_signatures.filter("copies > 2")),
        SIGNATURE_COLUMNS,
        "inner",
    )
    intermediate_ids = intermediate_ids.filter("listing_id NOT IN (first_id, last_id)")
    return shared_signatures.select("first_id", "last_id").union(
        intermediate_ids.select("first_id", "listing_id")
    )
