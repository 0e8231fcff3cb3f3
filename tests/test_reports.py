"""Tests for lookup, profiling, history and lineage reports against hand-computed results."""

import pytest

from dormer import schemas
from dormer.analytics.price_history import price_changes
from dormer.plans.lineage import trace_deliveries
from dormer.plans.rebuild import preview_city_table
from dormer.quality import bronze_profile, silver_profile
from dormer.silver import audit, fills, stand_ins
from dormer.silver.build import apply_fills, as_of, clean, clean_history
from dormer.sources.scratch import materialize
from tests.support import (
    HEADER,
    assert_same_table,
    make_bronze_df,
    collect_column_by_id,
    make_csv_line,
    collect_sorted_rows,
    make_silver_df,
    table,
    utc,
)

JANUARY, MARCH, JULY = (utc(2025, month, 1) for month in (1, 3, 7))

COLUMNS = (
    "listing_id property_type country city neighborhood surface_m2 num_rooms num_bathrooms floor"
    " price heating_type parking energy_rating load_timestamp"
)
ROWS = [
    (
        1,
        "house",
        "Austria",
        "Graz",
        "Lend",
        100,
        3,
        1,
        0,
        "100000",
        "gas",
        "yes",
        "b",
        JANUARY,
    ),
    (
        1,
        "House",
        "Austria",
        "Graz",
        "Lend",
        100,
        4,
        2,
        1,
        "200000",
        "gas",
        "1",
        "B",
        MARCH,
    ),
    (
        2,
        "house",
        "Spain",
        "Graz",
        "Gries",
        9999,
        11,
        None,
        None,
        "5",
        "oil",
        "no",
        "C",
        JANUARY,
    ),
    (
        3,
        "studio",
        None,
        None,
        None,
        10,
        1,
        None,
        None,
        "300000",
        None,
        None,
        None,
        MARCH,
    ),
    (4, "studio", " ", "", None, 30, None, 4, None, None, "wood", "0", None, JANUARY),
    (
        None,
        "villa",
        None,
        "Graz",
        "Gries",
        900,
        2,
        9,
        8,
        "on request",
        None,
        None,
        None,
        JANUARY,
    ),
]

EXPECTED_REPORTS = {
    stand_ins.neighborhood_votes: [("Graz", "gries", 2, 4, True)],
    stand_ins.heating_votes: [
        ("house", "gas", 2, 3, False),
        ("studio", "wood", 1, 1, False),
    ],
    stand_ins.energy_votes: [
        ("house", "before-1990", "gas", "B", 2, 2),
        ("house", "before-1990", "oil", "C", 1, 1),
    ],
    stand_ins.parking_votes: [
        ("house", "large", "NO", 0, 1),
        ("house", "medium", "YES", 2, 0),
        ("studio", "small", "NO", 0, 1),
    ],
    stand_ins.stand_ins_by_type: [
        ("house", 100, 3.5, 0.5, "gas"),
        ("studio", 30, 1, None, "wood"),
        ("villa", None, 2, 8, None),
    ],
    stand_ins.overall_stand_ins: [(200_000, 228, 3, 3, None, 1, "B")],
    audit.price_bias: [
        ("Austria", 1, 0, 200_000, 200_000, 1),
        ("Spain", 1, 1, 200_000, None, None),
        ("Unknown", 2, 1, 250_000, 300_000, 25 / 30),
    ],
    bronze_profile.outliers_by_type: [
        ("house", 3, 1, 0, 0, 1, 1),
        ("studio", 2, 0, 1, 0, 0, 0),
        ("villa", 1, 0, 0, 1, 0, 0),
    ],
    bronze_profile.country_conflicts: [("Graz", "Spain", "Austria", 1)],
    price_changes: [(1, MARCH, JANUARY, 100_000, 200_000, 1)],
}


@pytest.fixture(scope="module")
def bronze(spark):
    return make_bronze_df(spark, (dict(zip(COLUMNS.split(), row)) for row in ROWS))


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_returns_expected_rows(bronze, report):
    assert collect_sorted_rows(report(bronze)) == EXPECTED_REPORTS[report]


def test_imputes_floor_by_property_type_and_bathrooms_globally(bronze):
    imputed_df = apply_fills(bronze, [fills.floor(), fills.build_bathrooms_rule()])
    assert collect_sorted_rows(imputed_df) == [
        (1, 0, 1),
        (1, 1, 2),
        (2, 0.5, 3),
        (3, 1, 3),
        (4, 1, 4),
    ]


def test_reports_imputation_rates_and_backtest_error(bronze):
    assert ("price", 2, 1, 1, 0.5) in collect_sorted_rows(
        audit.compute_imputation_rates(bronze)
    )
    assert ("price", 2, 0, 150_000) in collect_sorted_rows(
        audit.backtest(bronze, MARCH)
    )


def test_profiles_missing_values_and_spelling_variants(bronze):
    assert collect_sorted_rows(
        bronze_profile.profile_missing_values(bronze, ["country", "floor"])
    ) == [
        ("country", 2, 1, 0.5, 3),
        ("floor", 3, 0, 0.5, 3),
    ]
    variants_df = bronze_profile.find_spelling_variants(
        bronze, ["property_type", "city"]
    )
    assert collect_sorted_rows(variants_df) == [
        ("property_type", "house", 2, 3, "house")
    ]


def test_silver_profile_reports_inconsistent_measures_and_summary_metrics(spark):
    valid_row = {"price": 100, "surface_m2": 3, "price_per_m2": 33.33}
    silver = make_silver_df(
        spark, [valid_row, valid_row | {"listing_id": 1, "year_built": 2000}]
    )
    inconsistent_df = silver_profile.find_inconsistent_measures(silver, 2024)
    assert collect_sorted_rows(inconsistent_df) == [(1, "property_age", None, 24)]
    assert collect_sorted_rows(silver_profile.compute_summary_metrics(silver)) == [
        (2, 1, 1, 27, 100, 3)
    ]


def test_groups_unparseable_values_by_reason_and_pattern(spark):
    dates = [
        "2025/01/13",
        "2025/02/01",
        "01/13/2025",
        "3/1/2025",
        "31/02/2025",
        "soon",
        "May 2025",
    ]
    rows = [
        *({"listing_date": text} for text in [*dates, "13/01/2025"]),
        {"price": "1,250,000"},
    ]
    assert collect_sorted_rows(
        bronze_profile.find_unparseable_formats(make_bronze_df(spark, rows))
    ) == [
        ("listing_date", "impossible day", "99/99/9999", 1, "31/02/2025"),
        ("listing_date", "month first", "99/99/9999", 1, "01/13/2025"),
        ("listing_date", "no digits", "soon", 1, "soon"),
        ("listing_date", "other format", "May 9999", 1, "May 2025"),
        ("listing_date", "unpadded", "9/9/9999", 1, "3/1/2025"),
        ("listing_date", "year first", "9999/99/99", 2, "2025/01/13"),
        ("price", "other format", "9,9,9", 1, "1,250,000"),
    ]


def test_star_schema_neither_drops_nor_duplicates_listings(spark):
    rows = [{"city": city} for city in ("Graz", "Graz", " Graz", None, "")]
    summary_df = preview_city_table(
        make_bronze_df(spark, [*rows, rows[0] | {"listing_id": 1}]), 2026
    )
    assert collect_sorted_rows(summary_df.select("city", "listings")) == [
        ("", 1),
        ("Graz", 3),
        (None, 1),
    ]
    assert any("/fact_listing/" in file for file in summary_df.inputFiles())


def test_country_mode_fills_only_missing_values_and_overrides_static_lookup(spark):
    locations = [("Graz", "Peru"), ("Graz", "Chad"), ("Graz", None), ("Linz", "")]
    locations += [("", "Mali"), ("", "")]
    bronze = make_bronze_df(
        spark, ({"city": city, "country": country} for city, country in locations)
    )
    countries = collect_column_by_id(
        clean(bronze, 2026, country_by_vote=True), "country"
    )
    assert countries == ["Peru", "Chad", "Chad", "Austria", "Mali", "Unknown"]


def test_history_adds_version_only_when_cleaned_value_changes(spark):
    monthly_prices = [
        (1, "5000"),
        (2, "5000 EUR"),
        (3, "7000"),
        (3, "6000"),
        (7, "5000"),
    ]
    rows = (
        {"listing_id": 1, "price": p, "load_timestamp": utc(2025, m, 1)}
        for m, p in monthly_prices
    )
    bronze = make_bronze_df(spark, rows)
    history_df = materialize(clean_history(bronze, 2026))
    assert collect_sorted_rows(
        history_df.select("version_no", "price", "valid_from", "valid_to")
    ) == [
        (1, 5000, JANUARY, MARCH),
        (2, 6000, MARCH, JULY),
        (3, 5000, JULY, None),
    ]
    assert collect_column_by_id(as_of(history_df, MARCH), "price") == [6000]
    assert_same_table(as_of(history_df, JULY), clean(bronze, 2026))


def test_lineage_accounts_for_every_input_line(spark, bronze):
    existing_line = make_csv_line(listing_id=1)
    new_line = make_csv_line(listing_id=8)
    lines = [
        existing_line,
        new_line,
        new_line,
        "  ",
        "\t",
        make_csv_line(listing_id="x"),
    ]
    files = {"a": lines, "b": lines, "c": lines[::-1], "d": [], "e": []}
    numbered_lines = (
        (f, n, line, JULY)
        for f in files
        for n, line in enumerate([HEADER, *files[f]], 1)
    )
    lines_df = table(spark, schemas.LISTING_FILES, numbered_lines)
    assert collect_sorted_rows(trace_deliveries(lines_df, bronze, JULY)) == [
        ("a", 6, 1, 1, 1, 2, 1, 1, None),
        ("b", 6, 1, 1, 1, 0, 3, 0, "a"),
        ("c", 6, 1, 1, 1, 0, 3, 0, None),
        ("d", 0, 0, 0, 0, 0, 0, 0, None),
        ("e", 0, 0, 0, 0, 0, 0, 0, None),
    ]
