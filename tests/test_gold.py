"""Tests for building, upserting, deduplicating and querying the star schema."""

from datetime import date

import pytest

from dormer import schemas
from dormer.catalog import VISUALS
from dormer.gold.build import (
    build_star,
    upsert_star,
    deduplicate_star,
    replace_dimension,
)
from dormer.gold.dimensions import (
    DATE,
    DIMENSIONS,
    LOCATION,
    build_dimension,
    extend_dimension,
)
from dormer.gold.star import FACT_TABLE, Star
from dormer.quality.integrity import dimension_validity, key_integrity
from dormer.sources.exports import read_silver
from dormer.sources.layer import Layer
from dormer.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    collect_column_by_id,
    collect_sorted_rows,
    make_silver_df,
    table,
)


@pytest.fixture
def gold(spark, tmp_path):
    return Layer(spark, str(tmp_path))


def make_silver_locations_df(spark, *locations):
    return make_silver_df(
        spark, (dict(zip(LOCATION.attributes, location)) for location in locations)
    )


def test_shared_dimension_member_gets_one_key_without_fact_fan_out(spark, gold):
    silver_df = make_silver_locations_df(
        spark,
        *(("FR", "Paris", neighborhood) for neighborhood in "baa"),
        ("FR", None, "a"),
    )
    star = build_star(silver_df, gold)
    assert collect_sorted_rows(star.members(LOCATION)) == [
        (1, "FR", "Paris", "a"),
        (2, "FR", "Paris", "b"),
        (3, "FR", None, "a"),
    ]
    assert collect_column_by_id(star.fact, "location_key") == [2, 1, 1, None]


def test_date_dimension_excludes_null_dates(spark, gold):
    star = build_star(
        make_silver_df(spark, [{"listing_date": date(2024, 12, 31)}, {}]), gold
    )
    assert collect_sorted_rows(star.members(DATE)) == [
        (1, date(2024, 12, 31), 2024, 12, 31, 4)
    ]


def test_build_star_passes_integrity_checks_and_round_trips_silver(
    spark, gold, data_dir
):
    silver_df = read_silver(spark, data_dir).dropna()
    build_star(silver_df, gold)
    star = Star.published(gold)
    assert all(
        row.passed and row.unused_keys == 0 for row in key_integrity(star).collect()
    )
    assert all(row.passed for row in dimension_validity(star).collect())
    assert_same_table(star.listings(*schemas.SILVER.names), silver_df)


def test_extend_dimension_preserves_keys_and_adds_new_members_once(spark, any_size):
    published_df = table(
        spark, schemas.DIM_LOCATION, [(9, "FR", None, "a"), (4, "FR", None, "a")]
    )
    silver_df = make_silver_locations_df(
        spark, ("FR", None, "a"), (None, "b", "b"), ("AT", "c", "c"), ("AT", "c", "c")
    )
    extended_df = materialize(extend_dimension(silver_df, LOCATION, published_df))
    assert collect_sorted_rows(extended_df) == [
        (4, "FR", None, "a", False),
        (9, "FR", None, "a", False),
        (10, "AT", "c", "c", True),
        (11, None, "b", "b", True),
    ]
    assert (
        extend_dimension(silver_df, LOCATION, extended_df).filter("is_new").count() == 0
    )


def test_upsert_star_updates_listings_and_preserves_surrogate_keys(spark, gold):
    initial_star = build_star(
        make_silver_locations_df(spark, ("FR", "Paris", "a"), ("IT", "Rome", "a")), gold
    )
    updated_listing = {
        "listing_id": 2,
        "country": "AT",
        "city": "Graz",
        "neighborhood": "a",
    }
    updated_star = upsert_star(
        initial_star, make_silver_df(spark, [updated_listing]), gold
    )
    assert collect_sorted_rows(
        updated_star.listings("listing_id", "location_key", "city")
    ) == [
        (1, 1, "Paris"),
        (2, 3, "Graz"),
    ]


def test_upsert_star_recomputes_all_ages_for_reference_year(spark, gold):
    initial_star = build_star(
        make_silver_df(spark, [{"year_built": 2000, "property_age": 23}]), gold
    )
    new_listings_df = make_silver_df(
        spark, [{"listing_id": 2, "year_built": 2000, "property_age": 24}]
    )
    assert collect_column_by_id(
        upsert_star(initial_star, new_listings_df, gold, 2024).fact, "property_age"
    ) == [24, 24]


def test_replace_dimension_rejects_renumbering_referenced_keys(spark, gold):
    published_df = build_star(
        make_silver_locations_df(spark, ("IT", "Rome", "a")), gold
    ).members(LOCATION)
    new_silver_df = make_silver_locations_df(
        spark, ("AT", "Graz", "a"), ("IT", "Rome", "a")
    )
    with pytest.raises(ValueError, match="mislabel"):
        replace_dimension(build_dimension(new_silver_df, LOCATION), LOCATION, gold)
    replace_dimension(
        extend_dimension(new_silver_df, LOCATION, published_df), LOCATION, gold
    )
    assert collect_sorted_rows(Star.published(gold).listings("city")) == [("Rome",)]


def test_deduplicate_star_produces_valid_dimensions_and_is_idempotent(
    spark, gold, data_dir
):
    invalid_star = Star.exported(spark, data_dir)
    deduplicated_star = deduplicate_star(invalid_star, gold)
    assert not any(row.passed for row in dimension_validity(invalid_star).collect())
    assert all(row.passed for row in dimension_validity(deduplicated_star).collect())
    assert (
        deduplicated_star.fact.groupBy().sum("merged_rows").first()[0]
        == invalid_star.fact.count()
    )

    rerun_star = deduplicate_star(deduplicated_star, gold)
    assert_same_table(
        rerun_star.fact.drop("merged_rows"), deduplicated_star.fact.drop("merged_rows")
    )
    for dimension in DIMENSIONS:
        assert_same_table(
            rerun_star.members(dimension), deduplicated_star.members(dimension)
        )


@pytest.fixture(scope="module")
def filtered_and_cut(spark, data_dir):
    """Return a filtered star schema and an equivalent one backed by a pre-filtered fact table."""
    star = Star.exported(spark, data_dir)
    filtered_star = star.among("country", ["France", "Spain"]).among(
        "condition", ["New", "Old"]
    )
    filtered_star = filtered_star.between("price", 0, 900_000).between(
        "price", 200_000, 2_000_000
    )
    matching_df = star.listings(
        *schemas.FACT_LISTING.names, "country", "condition"
    ).filter(
        "country IN ('France', 'Spain') AND condition IN ('New', 'Old')"
        " AND price BETWEEN 200000 AND 900000"
    )
    fact_df = materialize(matching_df.drop("country", "condition"))
    assert not fact_df.isEmpty()
    return filtered_star, Star(
        lambda name: fact_df if name == FACT_TABLE else star.read(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in VISUALS if name != "quantiles_per_m2"]
)
def test_exact_visuals_apply_filters(filtered_and_cut, name):
    assert_same_table(*map(VISUALS[name], filtered_and_cut))
