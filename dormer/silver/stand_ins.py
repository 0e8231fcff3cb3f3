"""Lookup tables of the fill values used for imputation, with their supporting counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import rules
from dormer.functions.listing import standard_type
from dormer.functions.text import nullify_empty
from dormer.operators.lookup import lookup
from dormer.operators.modes import compute_modes
from dormer.operators.sizing import materialize_unless_small
from dormer.operators.statistics import Grouping, compute_group_statistics
from dormer.silver import fills
from dormer.silver.dedup import drop_null_ids


def type_spellings(bronze: DataFrame) -> DataFrame:
    """Return each raw property type spelling, its canonical name and whether that is accepted."""
    spellings = bronze.groupBy("property_type").count().toDF("raw_type", "row_count")
    canonical_type = standard_type("raw_type")
    is_accepted = F.coalesce(canonical_type.isin(*rules.PROPERTY_TYPES), F.lit(False))
    return spellings.select(
        "raw_type",
        canonical_type.alias("property_type"),
        "row_count",
        is_accepted.alias("accepted"),
    )


def neighborhood_votes(bronze: DataFrame) -> DataFrame:
    """Return the most frequent neighborhood per city."""
    return _compute_group_modes(bronze, fills.neighborhood()).selectExpr(
        "city_group AS city", "mode AS neighborhood", "votes", "total_votes", "tied"
    )


def heating_votes(bronze: DataFrame) -> DataFrame:
    """Return the most frequent heating type per property type."""
    return _compute_group_modes(bronze, fills.heating()).selectExpr(
        "type_group AS property_type",
        "mode AS heating_type",
        "votes",
        "total_votes",
        "tied",
    )


def energy_votes(bronze: DataFrame) -> DataFrame:
    """Return the most frequent energy rating per property type, construction period and heating."""
    return _compute_group_modes(bronze, fills.energy_rating()).selectExpr(
        "type_group AS property_type",
        "year_range",
        "heating_group AS heating_type",
        "mode AS energy_rating",
        "votes",
        "total_votes",
    )


def parking_votes(bronze: DataFrame) -> DataFrame:
    """Return the most frequent parking value per property type and size band. Ties resolve to NO."""
    return _compute_group_modes(bronze, fills.parking()).selectExpr(
        "type_group AS property_type",
        "surface_range",
        "mode AS parking",
        "IF(mode = 'YES', votes, total_votes - votes) AS yes_votes",
        "IF(mode = 'NO', votes, total_votes - votes) AS no_votes",
    )


def stand_ins_by_type(bronze: DataFrame) -> DataFrame:
    """Return the mean surface, median rooms, median floor and heating mode per property type."""
    fill_rules = [fills.surface(), fills.rooms(), fills.floor(), fills.heating()]
    rows_with_type = bronze.filter("property_type IS NOT NULL")
    return _compute_fill_statistics(
        rows_with_type, fill_rules, fills.BY_TYPE
    ).selectExpr(
        "type_group AS property_type",
        "round(type_surface) AS avg_surface",
        "type_rooms AS median_rooms",
        "type_floor AS median_floor",
        "usual_heating_type AS heating_mode",
    )


def overall_stand_ins(bronze: DataFrame) -> DataFrame:
    """Return the global fallback values as exactly one row, even if the input is empty."""
    return _compute_fill_statistics(bronze, fills.build_fill_rules(), ()).selectExpr(
        "first(overall_price) AS avg_price",
        "round(first(overall_surface)) AS avg_surface",
        "first(overall_rooms) AS median_rooms",
        "first(overall_num_bathrooms) AS median_bathrooms",
        "first(overall_year_built) AS median_year_built",
        "first(overall_floor) AS median_floor",
        "first(overall_energy_rating) AS energy_mode",
    )


def infer_countries_by_mode(bronze: DataFrame) -> DataFrame:
    """Return the city's most frequent country for each raw row with an id but no country."""
    locations = bronze.select(
        "listing_id",
        F.trim("city").alias("city"),
        nullify_empty(F.trim("country")).alias("country"),
    )
    city_modes = compute_modes(locations.filter("city != ''"), ["city"], "country")
    city_modes = materialize_unless_small(
        city_modes.select("city", "mode", "votes", "total_votes")
    )
    return lookup(
        drop_null_ids(locations).filter("country IS NULL"), city_modes, ["city"]
    ).selectExpr(
        "listing_id",
        "city",
        f"coalesce(mode, '{rules.DEFAULT_COUNTRY}') AS country",
        "coalesce(votes, 0) AS votes",
        "coalesce(total_votes, 0) AS total_votes",
    )


def _compute_group_modes(bronze: DataFrame, rule: fills.FillRule) -> DataFrame:
    """Compute a fill rule's per-group mode and counts, excluding rows with a null grouping key."""
    statistic = next(statistic for statistic in rule.statistics if statistic.by)
    keyed_rows = fills.with_groups(bronze).dropna(subset=list(statistic.by))
    return compute_modes(
        keyed_rows.withColumn("vote", statistic.value), statistic.by, "vote"
    )


def _compute_fill_statistics(
    bronze: DataFrame, fill_rules: list[fills.FillRule], group_keys: Grouping
) -> DataFrame:
    statistics = [
        statistic
        for rule in fill_rules
        for statistic in rule.statistics
        if statistic.by == group_keys
    ]
    return compute_group_statistics(fills.with_groups(bronze), statistics)[group_keys]
