"""Full refresh of silver from bronze and of gold from silver."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from dormer.dashboard import figures
from dormer.dashboard.market import SLICER_SUMMARY_TABLE, slicer_summary
from dormer.gold.build import build_star, write_star
from dormer.gold.dimensions import DIMENSIONS
from dormer.gold.star import FACT_TABLE, Star
from dormer.models.city_names import with_resolved_cities
from dormer.plans.checks import GOLD_CHECKS_TABLE
from dormer.silver.build import SILVER_TABLE, clean
from dormer.sources.layer import Layer, Release
from dormer.sources.warehouse import Warehouse, refresh_views

LAYERS = ("silver", "gold")

# Optional cleaning steps, all disabled by default.
CLEANING_OPTIONS = {
    "canonical_types": "count 'apt' as 'apartment'",
    "country_by_vote": "fill a missing country with the one most often given for the city",
    "resolve_cities": "merge misspelt cities first",
}


def rebuild(
    bronze: DataFrame,
    warehouse: Warehouse,
    year: int,
    layers: Collection[str] = LAYERS,
    **cleaning: bool,
) -> None:
    """Overwrite the tables in the given layers and refresh their views.

    Gold is built from the published silver table. Any `CLEANING_OPTIONS` passed in are persisted
    with silver and apply to later rebuilds and daily runs until overridden.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"cannot rebuild {sorted(unknown)}; the layers are {LAYERS}")
    if unknown := set(cleaning) - set(CLEANING_OPTIONS):
        raise ValueError(
            f"{sorted(unknown)} are not among the options {list(CLEANING_OPTIONS)}"
        )
    if "silver" in layers:
        _rebuild_silver(bronze, warehouse.silver, year, cleaning)
        refresh_views(warehouse.silver)
    if "gold" in layers:
        with warehouse.gold.release() as release:
            write_star(warehouse.silver.read(SILVER_TABLE), release)
            _sync_derived_tables(release)
        refresh_views(warehouse.gold)


def copy_star(star: Star, gold: Layer) -> None:
    """Publish a copy of an existing star schema to gold, together with its slicer summary."""
    with gold.release() as release:
        for table in (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE):
            release.replace(table, star.read(table))
        _sync_derived_tables(release)
    refresh_views(gold)


def preview_city_table(bronze: DataFrame, year: int) -> DataFrame:
    """Build the dashboard's unfiltered city summary using temporary silver and gold tables."""
    scratch = Warehouse.temporary(bronze.sparkSession)
    silver = scratch.silver.replace(SILVER_TABLE, clean(bronze, year))
    return figures.summarize(
        build_star(silver, scratch.gold), ["city"], figures.CITY_MEANS
    )


def _rebuild_silver(
    bronze: DataFrame, silver: Layer, year: int, overrides: Mapping[str, bool]
) -> None:
    with silver.release() as release:
        release.marks["cleaning"] = {**release.marks.get("cleaning", {}), **overrides}
        options = dict(release.marks["cleaning"])
        if options.pop("resolve_cities", False):
            bronze = with_resolved_cities(bronze)
        release.replace(SILVER_TABLE, clean(bronze, year, **options))


def _sync_derived_tables(release: Release) -> None:
    """Rebuild the slicer summary and drop stale check results after the star is replaced."""
    release.replace(SLICER_SUMMARY_TABLE, slicer_summary(Star(release.read)))
    release.drop(GOLD_CHECKS_TABLE)
