"""Per-column fill rules that define which raw values are valid and how to impute the rest.

A rule reads raw values only, never another rule's result, so rules can be applied alone or together
and in any order. Imputation statistics are computed over all raw rows, including duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer import rules
from dormer.functions import listing, parsing
from dormer.functions.text import (
    first_match,
    lowered,
    nullify_empty,
    recode,
    trim_upper,
)
from dormer.operators.lookup import lookup_all
from dormer.operators.sizing import (
    is_small,
    measure_in_parallel,
    materialize_unless_small,
)
from dormer.operators.stacking import union_all
from dormer.operators.statistics import (
    StatisticKind,
    Statistic,
    compute_group_statistics,
)
from dormer.sources.scratch import materialize

# Grouping keys for the imputation statistics. `with_groups` adds these columns.
BY_CITY = ("city_group",)
BY_TYPE = ("type_group",)
BY_TYPE_AND_SIZE = ("type_group", "surface_range")
BY_TYPE_PERIOD_AND_HEATING = ("type_group", "year_range", "heating_group")


@dataclass(frozen=True)
class FillRule:
    """Imputation rule for one `column`: coalesces the raw value with its fallbacks, in order.

    `given` is the normalized raw value, or null if it is missing or rejected. `stand_ins` maps each
    reported source label to a fallback expression, which can reference the `statistics` by name.
    """

    column: str
    given: Column
    stand_ins: Mapping[str, Column | str]
    statistics: Sequence[Statistic] = ()

    def value(self) -> Column:
        """Return the cleaned value."""
        return F.coalesce(self.given, *self.stand_ins.values())

    def source(self) -> Column:
        """Return 'given', the label of the fallback used, or 'none' if the value is null."""
        sources = {"given": self.given, **self.stand_ins}.items()
        return first_match(
            (F.isnotnull(value), name) for name, value in sources
        ).otherwise("none")


def with_groups(bronze: DataFrame, *, canonical_types: bool = False) -> DataFrame:
    """Add the grouping columns required by the fill rules.

    An alias such as 'apt' is treated as a separate type, with its own statistics and no
    plausibility limits, unless `canonical_types` is set to map it to its canonical type.
    """
    normalize_type = listing.standard_type if canonical_types else lowered
    return bronze.withColumns(
        {
            "type_group": normalize_type("property_type"),
            "city_group": F.trim("city"),
            "heating_group": lowered("heating_type"),
            "year_range": listing.year_range("year_built"),
            "surface_range": listing.surface_range("surface_m2"),
        }
    )


def with_statistics(
    rows: DataFrame,
    fill_rules: Sequence[FillRule],
    population: DataFrame,
    *,
    costly_rows: bool = False,
    more_rows: DataFrame | None = None,
) -> DataFrame:
    """Compute the statistics that `fill_rules` need over `population` and join them to `rows`.

    Tables too large to broadcast are joined only to rows with a missing value they could fill. This
    scans `rows` twice, so set `costly_rows` to materialize them first in that case. `more_rows` are
    unioned with `rows`, but are assumed to be cheap to scan and are never materialized.
    """
    statistics = [statistic for rule in fill_rules for statistic in rule.statistics]
    tables = {
        keys: materialize_unless_small(table)
        for keys, table in compute_group_statistics(population, statistics).items()
    }
    measure_in_parallel(table for keys, table in tables.items() if keys)
    large_groupings = [
        keys for keys, table in tables.items() if keys and not is_small(table)
    ]
    large_table_rules = (
        rule
        for rule in fill_rules
        if any(s.by in large_groupings for s in rule.statistics)
    )
    needs_lookup = reduce(
        or_, (F.isnull(rule.given) for rule in large_table_rules), F.lit(False)
    )
    if large_groupings and costly_rows:
        rows = materialize(rows)
    if more_rows is not None:
        rows = union_all([more_rows, rows])
    return lookup_all(rows, tables, needed=needs_lookup)


def country() -> FillRule:
    """Fill missing countries from the static lookup of major cities."""
    city_country = recode("city_group", rules.COUNTRY_CITIES)
    fallbacks = {"city": city_country, "default": F.lit(rules.DEFAULT_COUNTRY)}
    return FillRule("country", nullify_empty(F.trim("country")), fallbacks)


def country_by_vote() -> FillRule:
    """Fill missing countries with the mode for the city, falling back to the `country` rule."""
    base_rule = country()
    observed_country = F.when(F.col("city_group") != "", base_rule.given)
    city_mode = Statistic(
        "usual_country", StatisticKind.MODE, observed_country, BY_CITY
    )
    return FillRule(
        "country",
        base_rule.given,
        {"group": city_mode.name, **base_rule.stand_ins},
        [city_mode],
    )


def neighborhood() -> FillRule:
    """Lowercase neighborhoods and fill missing ones with the mode for the city."""
    observed = nullify_empty(lowered("neighborhood"))
    return _build_mode_rule(
        "neighborhood", observed, BY_CITY, rules.DEFAULT_NEIGHBORHOOD
    )


def surface() -> FillRule:
    """Fill missing or implausible surfaces with the type's mean, rounded to whole square metres."""
    observed = listing.nullify_implausible_surface("surface_m2", "type_group")
    type_mean = Statistic("type_surface", StatisticKind.MEAN, observed, BY_TYPE)
    global_mean = Statistic(
        "overall_surface",
        StatisticKind.MEAN,
        listing.nullify_undersized_surface("surface_m2"),
    )
    fallbacks = {"group": F.round(type_mean.name), "global": F.round(global_mean.name)}
    return FillRule("surface_m2", observed, fallbacks, [type_mean, global_mean])


def rooms() -> FillRule:
    """Fill missing or implausible room counts with the type's median, rounded to whole rooms."""
    observed = listing.nullify_implausible_rooms("num_rooms", "type_group")
    type_median = Statistic("type_rooms", StatisticKind.MEDIAN, observed, BY_TYPE)
    global_median = Statistic(
        "overall_rooms", StatisticKind.MEDIAN, F.expr("num_rooms")
    )
    fallbacks = {
        "group": F.round(type_median.name),
        "global": F.round(global_median.name),
    }
    return FillRule("num_rooms", observed, fallbacks, [type_median, global_median])


def build_bathrooms_rule() -> FillRule:
    """Fill missing bathroom counts with the global median."""
    return _build_global_median_rule("num_bathrooms")


def floor() -> FillRule:
    """Fill missing floors with the median for the property type."""
    observed = F.expr("double(floor)")
    type_median = Statistic("type_floor", StatisticKind.MEDIAN, observed, BY_TYPE)
    global_median = Statistic("overall_floor", StatisticKind.MEDIAN, observed)
    fallbacks = {"group": type_median.name, "global": global_median.name}
    return FillRule("floor", observed, fallbacks, [type_median, global_median])


def year_built() -> FillRule:
    """Fill missing construction years with the global median."""
    return _build_global_median_rule("year_built")


def price() -> FillRule:
    """Fill missing, unparseable or unrealistic prices with the mean of all valid prices."""
    observed = parsing.parse_valid_price("price")
    global_mean = Statistic("overall_price", StatisticKind.MEAN, observed)
    return FillRule("price", observed, {"global": global_mean.name}, [global_mean])


def listing_date() -> FillRule:
    """Parse listing dates in the supported formats, falling back to a fixed default date."""
    observed = parsing.listing_date("listing_date")
    return FillRule(
        "listing_date", observed, {"default": F.expr(f"DATE '{rules.DEFAULT_DATE}'")}
    )


def condition() -> FillRule:
    """Capitalize conditions and infer missing ones from the raw energy rating."""
    inferred = recode(trim_upper("energy_rating"), rules.CONDITION_RATINGS)
    fallbacks = {"rating": inferred, "default": F.lit(rules.DEFAULT_CONDITION)}
    return FillRule("condition", listing.normalize_condition("condition"), fallbacks)


def heating() -> FillRule:
    """Lowercase heating types and fill missing ones with the mode for the property type."""
    return _build_mode_rule(
        "heating_type", nullify_empty("heating_group"), BY_TYPE, rules.DEFAULT_HEATING
    )


def parking() -> FillRule:
    """Normalize parking to YES or NO, falling back to the mode for the type and size band."""
    observed = listing.normalize_parking("parking")
    return _build_mode_rule(
        "parking", observed, BY_TYPE_AND_SIZE, rules.DEFAULT_PARKING
    )


def energy_rating() -> FillRule:
    """Keep ratings from A to G and fill the rest with the mode for the type, period and heating."""
    rating = listing.normalize_rating("energy_rating")
    group_mode = Statistic(
        "usual_energy_rating", StatisticKind.MODE, rating, BY_TYPE_PERIOD_AND_HEATING
    )
    global_mode = Statistic("overall_energy_rating", StatisticKind.MODE, rating)
    observed = listing.parse_energy_class("energy_rating")
    fallbacks = {"group": group_mode.name, "global": global_mode.name}
    return FillRule("energy_rating", observed, fallbacks, [group_mode, global_mode])


def build_fill_rules(*, vote_on_country: bool = False) -> list[FillRule]:
    """Build the fill rules for all imputed silver columns, in schema order."""
    return [
        country_by_vote() if vote_on_country else country(),
        neighborhood(),
        surface(),
        rooms(),
        build_bathrooms_rule(),
        floor(),
        year_built(),
        price(),
        listing_date(),
        condition(),
        heating(),
        parking(),
        energy_rating(),
    ]


def _build_mode_rule(
    column: str, given: Column, group_keys: tuple[str, ...], default: str
) -> FillRule:
    group_mode = Statistic(f"usual_{column}", StatisticKind.MODE, given, group_keys)
    return FillRule(
        column,
        given,
        {"group": group_mode.name, "default": F.lit(default)},
        [group_mode],
    )


def _build_global_median_rule(column: str) -> FillRule:
    observed = F.expr(f"double({column})")
    global_median = Statistic(f"overall_{column}", StatisticKind.MEDIAN, observed)
    return FillRule(column, observed, {"global": global_median.name}, [global_median])
