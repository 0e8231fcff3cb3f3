"""Column expressions for listing business rules: normalisation, binning and range checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dormer import rules
from dormer.functions.constants import map_lookup
from dormer.functions.text import lowered, nullify_empty, recode, trim_upper


def standard_type(raw_type: str) -> Column:
    """Lowercase the property type and resolve aliases. Unknown types pass through."""
    normalized_type = lowered(raw_type)
    return F.coalesce(
        recode(normalized_type, rules.PROPERTY_TYPE_ALIASES), normalized_type
    )


def normalize_location_columns() -> dict[str, Column]:
    """Normalise the raw city and neighborhood for comparison, converting blanks to null."""
    return {
        "city": nullify_empty(F.trim("city")),
        "neighborhood": nullify_empty(lowered("neighborhood")),
    }


def year_range(year_built: str) -> Column:
    """Return the construction period, defaulting to the earliest if the year is null."""
    when_clauses = (
        f"WHEN {year_built} >= {lower} THEN '{label}'"
        for label, lower in rules.YEAR_RANGES.items()
    )
    return F.expr(
        f"CASE {' '.join(when_clauses)} ELSE '{rules.EARLIEST_YEAR_RANGE}' END"
    )


def surface_range(surface: str) -> Column:
    """Return the size band, defaulting to the smallest if the surface area is null."""
    when_clauses = (
        f"WHEN {surface} > {lower} THEN '{label}'"
        for label, lower in rules.SURFACE_BANDS.items()
    )
    return F.expr(
        f"CASE {' '.join(when_clauses)} ELSE '{rules.SMALLEST_SURFACE_BAND}' END"
    )


def get_min_surface(property_type: str) -> Column:
    """Return the minimum plausible surface area for the property type, or null if undefined."""
    min_by_type = {name: lower for name, (lower, _) in rules.SURFACE_RANGES.items()}
    return map_lookup(property_type, min_by_type, "double")


def get_max_surface(property_type: str) -> Column:
    """Return the maximum plausible surface area for the property type, or null if undefined."""
    max_by_type = {name: upper for name, (_, upper) in rules.SURFACE_RANGES.items()}
    return map_lookup(property_type, max_by_type, "double")


def get_max_rooms(property_type: str) -> Column:
    """Return the maximum plausible room count for the property type, or null if undefined."""
    return map_lookup(property_type, rules.ROOM_LIMITS, "double")


def nullify_unknown_surface(surface: str) -> Column:
    """Replace the 'unknown' surface area sentinel with null."""
    return F.expr(f"nullif({surface}, {rules.UNKNOWN_SURFACE})")


def nullify_undersized_surface(surface: str) -> Column:
    """Nullify the surface area if it is the 'unknown' sentinel or too small for any property."""
    return F.when(
        F.expr(f"{surface} >= {rules.MIN_COUNTED_SURFACE}"),
        nullify_unknown_surface(surface),
    )


def nullify_implausible_surface(surface: str, property_type: str) -> Column:
    """Nullify the surface area if it is the 'unknown' sentinel or out of range for the type."""
    known_surface = nullify_unknown_surface(surface)
    in_range = known_surface.between(
        get_min_surface(property_type), get_max_surface(property_type)
    )
    return F.when(F.coalesce(in_range, F.lit(True)), known_surface)


def nullify_implausible_rooms(rooms: str, property_type: str) -> Column:
    """Nullify the room count if it exceeds the limit for the property type."""
    room_count = F.expr(rooms)
    return F.when(
        F.coalesce(room_count <= get_max_rooms(property_type), F.lit(True)), room_count
    )


def normalize_condition(raw_condition: str) -> Column:
    """Trim and title-case the condition, converting blanks to null."""
    return F.initcap(nullify_empty(F.trim(raw_condition)))


def normalize_parking(raw_parking: str) -> Column:
    """Map the parking value to 'YES' or 'NO', or null if it is not recognised."""
    return recode(lowered(raw_parking), rules.PARKING_ANSWERS)


def parse_energy_class(raw_rating: str) -> Column:
    """Parse an energy class from A to G, returning null for any other value."""
    return recode(
        trim_upper(raw_rating), {letter: [letter] for letter in rules.ENERGY_RATINGS}
    )


def normalize_rating(raw_rating: str) -> Column:
    """Trim and uppercase the rating without validating it. Blank or unknown ratings become null."""
    rating_expr = f"upper(trim({raw_rating}))"
    return F.expr(
        f"IF({rating_expr} NOT IN ('', '{rules.UNKNOWN_RATING}'), {rating_expr}, NULL)"
    )


def property_age(year_built: str, reference_year: int) -> Column:
    """Compute the age of the building as of `reference_year`."""
    return F.expr(f"{reference_year:d} - {year_built}")


def compute_price_per_m2(price: str, surface: str) -> Column:
    """Divide price by surface area, returning null unless both are positive."""
    return F.expr(f"IF({price} > 0 AND {surface} > 0, {price} / {surface}, NULL)")


def price_per_m2(price: str, surface: str) -> Column:
    """Compute the price per square metre, rounded to the cent with ties away from zero."""
    return F.round(compute_price_per_m2(price, surface), 2)
