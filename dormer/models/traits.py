"""Feature preparation for the models: numeric range validation and categorical encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer import rules
from dormer.functions.constants import map_lookup
from dormer.functions.listing import standard_type
from dormer.functions.parsing import parse_valid_price
from dormer.functions.text import lowered, nullify_empty

# Valid ranges across all property types. These are stricter than the cleaning rules because a
# single outlier, such as a surface of -5 or a year of 198, would distort a model fit.
GLOBAL_SURFACE_RANGE = (rules.MIN_COUNTED_SURFACE, 2000)
GLOBAL_MAX_ROOMS = max(rules.ROOM_LIMITS.values())
MAX_BATHROOMS = 10
EARLIEST_YEAR = 1500

# Heating types common enough to get their own factor level.
HEATING_TYPES = ("central", "district", "electric", "gas", "heat pump", "oil", "wood")


def with_features(bronze: DataFrame, year: int) -> DataFrame:
    """Standardise property type and location, and nullify values out of range as of `year`.

    Adds the type's `min_surface`, `max_surface` and `max_rooms`, and a `*_code` per categorical
    feature: the value's 1-based index in its vocabulary, or 0 for any other value.
    """
    min_surfaces, max_surfaces = zip(
        GLOBAL_SURFACE_RANGE, *map(rules.SURFACE_RANGES.get, rules.PROPERTY_TYPES)
    )
    max_rooms = (GLOBAL_MAX_ROOMS, *map(rules.ROOM_LIMITS.get, rules.PROPERTY_TYPES))
    limits = {
        "min_surface": min_surfaces,
        "max_surface": max_surfaces,
        "max_rooms": max_rooms,
    }
    valid_ranges = {
        "surface_m2": ("min_surface", "max_surface"),
        "num_rooms": (1, "max_rooms"),
        "num_bathrooms": (0, MAX_BATHROOMS),
        "year_built": (EARLIEST_YEAR, year),
    }

    encoded_df = bronze.withColumn(
        "property_type", standard_type("property_type")
    ).withColumns(
        {
            **{
                name: nullify_empty(lowered(name))
                for name in ("country", "city", "neighborhood")
            },
            "price": parse_valid_price("price"),
            "type_code": _encode_category("property_type", rules.PROPERTY_TYPES),
            "condition_code": _encode_category(lowered("condition"), rules.CONDITIONS),
            "heating_code": _encode_category(lowered("heating_type"), HEATING_TYPES),
            "rating_code": _encode_category(
                lowered("energy_rating"), rules.ENERGY_RATINGS
            ),
        }
    )
    with_limits_df = encoded_df.selectExpr(
        "*", *(f"array{v}[type_code] AS {n}" for n, v in limits.items())
    )
    return with_limits_df.withColumns(
        {
            name: F.expr(
                f"IF({name} >= {low} AND {name} <= {high}, double({name}), NULL)"
            )
            for name, (low, high) in valid_ranges.items()
        }
    )


def _encode_category(lowercase_col: Column | str, vocabulary: Sequence[str]) -> Column:
    codes = {value.lower(): code for code, value in enumerate(vocabulary, start=1)}
    return F.zeroifnull(map_lookup(lowercase_col, codes, "int"))
