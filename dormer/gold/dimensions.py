"""Dimension tables: distinct combinations of silver attributes, each with a surrogate key."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.operators.lookup import join_on
from dormer.operators.ordering import number_rows


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension with `attributes` as its natural key and `derived` columns computed from them."""

    name: str
    attributes: tuple[str, ...]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns except the surrogate key."""
        return (*self.attributes, *self.derived)


LOCATION = Dimension("location", ("country", "city", "neighborhood"))
PROPERTY = Dimension(
    "property",
    ("property_type", "condition", "heating_type", "parking", "energy_rating"),
)
DATE = Dimension(
    "date",
    ("listing_date",),
    {part: f"{part}(listing_date)" for part in ("year", "month", "day", "quarter")},
)
DIMENSIONS = (LOCATION, PROPERTY, DATE)


def build_dimension(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from silver, assigning keys from 1 in ascending order with nulls last."""
    return _assign_surrogate_keys(
        _extract_members(silver, dimension), dimension, first_key=1
    )


def find_new_members(
    silver: DataFrame, dimension: Dimension, existing_df: DataFrame
) -> DataFrame:
    """Return silver members missing from `existing_df`, with keys starting after its maximum."""
    # One side is unique on the join key, so this join cannot fan out or skew.
    existing_members = existing_df.select(*dimension.attributes).distinct()
    members = _extract_members(silver, dimension)
    new_members = join_on(
        members, existing_members, dimension.attributes, "left_anti", null_safe=True
    )
    (max_key,) = existing_df.agg(F.max(dimension.key)).first()
    return _assign_surrogate_keys(new_members, dimension, first_key=(max_key or 0) + 1)


def extend_dimension(
    silver: DataFrame, dimension: Dimension, existing_df: DataFrame
) -> DataFrame:
    """Append new members to `existing_df`, flagged by `is_new`, preserving existing keys."""
    new_members = find_new_members(silver, dimension, existing_df).selectExpr(
        "*", "true AS is_new"
    )
    return existing_df.selectExpr(
        dimension.key, *dimension.columns, "false AS is_new"
    ).union(new_members)


def _extract_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Select distinct members. Nulls are kept, except null dates, which have no calendar parts."""
    members = silver.select(*dimension.attributes).distinct()
    return members.dropna() if dimension.derived else members


def _assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, first_key: int
) -> DataFrame:
    keyed_df = number_rows(members, dimension.attributes, dimension.key, first_key)
    derived_exprs = (f"{expr} AS {name}" for name, expr in dimension.derived.items())
    return keyed_df.selectExpr("*", *derived_exprs)
