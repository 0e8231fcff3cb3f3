"""Tests that the data quality checks detect exactly the injected violations."""

from datetime import date

import pytest

from dormer import schemas
from dormer.gold.star import Star
from dormer.quality import bronze_profile, integrity, suite
from dormer.quality.queries import silver_test_suite
from dormer.quality.suite import SILVER_SUITE, Suite
from dormer.sources.exports import read_silver
from dormer.sources.layer import Layer
from tests.support import (
    assert_same_table,
    make_bronze_df,
    collect_sorted_rows,
    make_silver_df,
    table,
    utc,
    write_export,
)

VALID_SILVER_ROW = {
    **{
        field.name: 1.0
        for field in schemas.SILVER
        if field.dataType.typeName() == "double"
    },
    **dict.fromkeys(("country", "city", "neighborhood", "heating_type"), ""),
    "property_type": "house",
    "listing_date": date(2024, 1, 1),
    "condition": "Old",
    "parking": "UNKNOWN",
    "energy_rating": "G",
}


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path))


def test_valid_table_passes_all_checks(spark, layer):
    suite_result = suite.run_suite(
        make_silver_df(spark, [VALID_SILVER_ROW, VALID_SILVER_ROW]), SILVER_SUITE, layer
    )
    assert suite_result.passed
    assert [row.passed for row in suite_result.results.collect()] == [True] * 23


def test_reports_every_failed_check(spark, layer):
    overrides = [
        {},
        {"listing_id": 1},
        {"city": None},
        {"parking": "yes"},
        {"parking": "yes"},
    ]
    suite_result = suite.run_suite(
        make_silver_df(spark, (VALID_SILVER_ROW | override for override in overrides)),
        SILVER_SUITE,
        layer,
    )
    assert (suite_result.passed, suite_result.failed) == (False, 3)
    assert collect_sorted_rows(
        suite_result.results.filter("NOT passed").drop("passed")
    ) == [
        ("accepted_values", "parking", 1, 2),
        ("not_null", "city", 1, 1),
        ("unique", "listing_id", 1, 2),
    ]


def test_must_pass_raises_on_failure_but_saves_results(spark, data_dir, layer):
    with pytest.raises(suite.SuiteFailed, match="data tests failed"):
        silver_test_suite(spark, data_dir, must_pass=True, output=layer.root)
    assert layer.read(suite.RESULTS_TABLE).count() == 23


def test_custom_suite_ignores_nulls_in_unique_and_accepted_values_checks(spark):
    custom_suite = Suite(unique=["code", "name"], accepted_values={"name": ["l'un"]})
    rows = [(None, "l'un"), (None, None), (1, None), (1, "x")]
    df = table(spark, "code int, name string", rows)
    assert collect_sorted_rows(suite.count_violations(df, custom_suite)) == [
        ("accepted_values", "name", 1, 1, False),
        ("unique", "code", 1, 2, False),
        ("unique", "name", 0, 0, True),
    ]


def test_quarantine_routes_every_row_to_exactly_one_table(spark, layer, data_dir):
    silver = read_silver(spark, data_dir)
    quarantined_df = suite.quarantine(silver, SILVER_SUITE, layer)
    valid_df = layer.read(suite.PASSING_TABLE)
    assert_same_table(valid_df.union(quarantined_df.drop("failures")), silver)
    assert quarantined_df.filter("size(failures) = 0").isEmpty()
    assert suite.run_suite(valid_df, SILVER_SUITE, layer).passed


def test_key_integrity_rejects_orphan_keys_but_allows_nulls(spark, tmp_path):
    fact_rows = [{"listing_id": 1, "location_key": key} for key in (1, 1, 5, 5, None)]
    dimension_rows = [{"location_key": 1}, {"location_key": 2}]
    export_dir = write_export(
        tmp_path, {"mart_fact": fact_rows, "mart_location": dimension_rows}
    )
    assert collect_sorted_rows(
        integrity.key_integrity(Star.exported(spark, export_dir))
    ) == [
        ("date", 0, 5, 0, 0, 0, True),
        ("location", 2, 1, 2, 1, 1, False),
        ("property", 0, 5, 0, 0, 0, True),
    ]


def test_duplicate_key_fails_dimension_validation(spark, tmp_path):
    dimension_rows = [
        {"location_key": 1, "country": "a", "city": "b", "neighborhood": n}
        for n in "cd"
    ]
    star = Star.exported(
        spark, write_export(tmp_path, {"mart_location": dimension_rows})
    )
    assert ("location", 2, 2, 0, 1, 0, False) in collect_sorted_rows(
        integrity.dimension_validity(star)
    )


def test_duplicate_id_is_ambiguous_only_if_latest_load_conflicts(spark):
    resolved_versions = [(1, 1, "a"), (1, 1, "b"), (1, 2, "a")]
    versions = [*resolved_versions, (2, 1, "a"), (2, 2, "a"), (2, 2, None), (3, 1, "a")]
    rows = (
        {"listing_id": n, "load_timestamp": utc(2025, 1, day), "city": c}
        for n, day, c in versions
    )
    duplicates_df = bronze_profile.find_duplicate_ids(make_bronze_df(spark, rows))
    assert collect_sorted_rows(duplicates_df.drop("first_loaded", "last_loaded")) == [
        (1, 3, 2, 2, False),
        (2, 3, 2, 2, True),
    ]
