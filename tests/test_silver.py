"""Tests for the silver cleaning rules, using small inputs with hand-computed results."""

from datetime import date

import pytest

from dormer import rules, schemas
from dormer.silver import audit, fills, stand_ins
from dormer.silver.build import clean, trace_dates, trace_fill, upsert
from dormer.silver.dedup import get_latest_versions_with_counts
from dormer.sources.layer import Layer
from tests.support import (
    assert_same_table,
    make_bronze_df,
    collect_column_by_id,
    collect_sorted_rows,
    make_silver_df,
    utc,
)

# Maps each rule to (input columns, cases). A case is (*inputs, expected value, expected source).
CASES = {
    fills.country: (
        ["country", "city"],
        [
            (" ", " Nice", "France", "city"),
            (None, "Düsseldorf", "Germany", "city"),
            (None, "nice", "Unknown", "default"),
            (" spain ", "Rome", "spain", "given"),
        ],
    ),
    fills.neighborhood: (
        ["city", "neighborhood"],
        [
            ("Lyon", " WEST", "west", "given"),
            ("Lyon ", "East", "east", "given"),
            ("Lyon", " ", "east", "group"),
            ("lyon", None, "unknown", "default"),
            (None, "North", "north", "given"),
            (None, None, "unknown", "default"),
        ],
    ),
    fills.surface: (
        ["property_type", "surface_m2"],
        [
            ("studio", 20.25, 20.25, "given"),
            ("Studio", 20.75, 20.75, "given"),
            ("studio", 109, 21, "group"),
            ("studio", 9999, 21, "group"),
            ("apt", -5, -5, "given"),
            (None, None, 50, "global"),
        ],
    ),
    fills.rooms: (
        ["property_type", "num_rooms"],
        [
            *(("house", rooms, rooms, "given") for rooms in (1, 2, 3, 8)),
            ("house", 11, 3, "group"),
            ("studio", 40, 6, "global"),
        ],
    ),
    fills.year_built: (
        ["year_built"],
        [(1995, 1995, "given"), (1996, 1996, "given"), (None, 1995.5, "global")],
    ),
    fills.price: (
        ["price"],
        [
            ("1000", 1000, "given"),
            ("2001 EUR", 2001, "given"),
            ("999", 1500.5, "global"),
        ],
    ),
    fills.listing_date: (
        ["listing_date"],
        [
            ("05/06/2022", date(2022, 6, 5), "given"),
            ("31/02/2025", date(2022, 1, 1), "default"),
        ],
    ),
    fills.condition: (
        ["condition", "energy_rating"],
        [
            (" needs WORK", "A", "Needs Work", "given"),
            ("", "b ", "New", "rating"),
            (None, "D", "Renovated", "rating"),
            (None, "G", "Old", "rating"),
            (None, "A+", "Good", "default"),
        ],
    ),
    fills.heating: (
        ["property_type", "heating_type"],
        [
            ("apartment", "ÉLECTRIQUE ", "électrique", "given"),
            ("Apartment", "", "électrique", "group"),
            ("apt", None, "unknown", "default"),
        ],
    ),
    fills.parking: (
        ["property_type", "surface_m2", "parking"],
        [
            ("villa", 200, "1", "YES", "given"),
            ("villa", 9999, "maybe", "YES", "group"),
            ("villa", 50, "yes", "YES", "given"),
            ("villa", 50, " No", "NO", "given"),
            ("villa", None, None, "NO", "group"),
            ("villa", 120, None, "NO", "default"),
        ],
    ),
    fills.energy_rating: (
        ["property_type", "heating_type", "energy_rating"],
        [
            ("house", "gas", "a+", "A+", "group"),
            ("house", "GAS", "Unknown", "A+", "group"),
            ("house", None, " c", "C", "given"),
            ("house", None, "C", "C", "given"),
            ("house", None, "H", "C", "global"),
        ],
    ),
}


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_imputation_rule_returns_expected_value_and_source(spark, rule):
    columns, cases = CASES[rule]
    trace_df = trace_fill(
        make_bronze_df(spark, (dict(zip(columns, case)) for case in cases)), rule()
    )
    assert [row[1:] for row in collect_sorted_rows(trace_df)] == [
        case[-2:] for case in cases
    ]


def test_trace_dates_reports_matched_format(spark):
    date_strings = [
        "2022-06-05",
        "05/06/2022",
        "05.06.2022",
        "05-06-2022",
        "31/02/2025",
    ]
    trace_df = trace_dates(
        make_bronze_df(spark, ({"listing_date": text} for text in date_strings))
    )
    assert collect_column_by_id(trace_df, "date_format") == [
        *rules.DATE_FORMATS,
        "default",
    ]


def test_imputation_statistics_include_duplicates_and_null_ids(spark):
    prices = [(1, "1000"), (1, "1000"), (None, "4000"), (2, None)]
    bronze = make_bronze_df(
        spark,
        ({"listing_id": listing_id, "price": price} for listing_id, price in prices),
    )
    assert collect_column_by_id(clean(bronze, 2026), "price") == [1000, 2000]


def test_listing_without_values_or_statistics_gets_defaults(spark):
    (row,) = clean(make_bronze_df(spark, [{}]), 2026).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "listing_id": 1,
        "country": "Unknown",
        "neighborhood": "unknown",
        "listing_date": date(2022, 1, 1),
        "condition": "Good",
        "heating_type": "unknown",
        "parking": "NO",
    }


def test_derived_measures_use_imputed_values_and_reference_year(spark):
    rows = [
        {"year_built": year, "price": "100000", "surface_m2": 33}
        for year in (1995, 1996)
    ]
    silver = clean(make_bronze_df(spark, [*rows, {}]), 2030)
    assert collect_sorted_rows(silver.select("property_age", "price_per_m2"))[1] == (
        34.5,
        3030.3,
    )


def test_apt_alias_uses_apartment_rules_only_with_canonical_types(spark):
    surface_by_type = {"Apartment": 80, "APT": 5}
    bronze = make_bronze_df(
        spark,
        ({"property_type": t, "surface_m2": s} for t, s in surface_by_type.items()),
    )
    assert collect_column_by_id(clean(bronze, 2026), "surface_m2") == [80, 5]
    assert collect_column_by_id(
        clean(bronze, 2026, canonical_types=True), "surface_m2"
    ) == [80, 80]


def test_deduplication_keeps_latest_load_and_breaks_ties_ascending_nulls_last(spark):
    versions = [
        (1, "Aachen", "1"),
        (2, None, "2"),
        (2, "bern", "3"),
        *[(2, "Zug", None)] * 2,
    ]
    rows = [
        {
            "listing_id": 7,
            "load_timestamp": utc(2025, 1, day),
            "city": city,
            "price": price,
        }
        for day, city, price in versions
    ]
    for ordered_rows in (rows, rows[::-1]):
        latest_df = get_latest_versions_with_counts(
            make_bronze_df(spark, [*ordered_rows, {"listing_id": None}])
        )
        assert collect_sorted_rows(latest_df.select("city", "price", "row_count")) == [
            ("Zug", None, 5)
        ]


def test_infers_country_by_mode_for_city_missing_from_lookup(spark):
    known_locations = [("Ösel", "Poland"), ("Ösel ", "Poland"), ("Ösel", "Denmark")]
    locations = [*known_locations, ("Ösel", " "), ("", None)]
    bronze = make_bronze_df(
        spark, ({"city": city, "country": country} for city, country in locations)
    )
    assert collect_sorted_rows(stand_ins.infer_countries_by_mode(bronze)) == [
        (4, "Ösel", "Poland", 2, 3),
        (5, "", "Unknown", 0, 0),
    ]


def test_upsert_replaces_all_matching_rows_and_is_idempotent(spark, tmp_path):
    archive_df = make_silver_df(
        spark, ({"listing_id": n, "city": "old"} for n in (1, 1, 2, 2))
    )
    incoming_df = make_silver_df(
        spark, ({"listing_id": n, "city": "new"} for n in (2, 3))
    )
    layer = Layer(spark, str(tmp_path))
    merged_df = upsert(archive_df, incoming_df, layer)
    assert collect_sorted_rows(merged_df.select("listing_id", "city", "action")) == [
        (1, "old", "kept"),
        (1, "old", "kept"),
        (2, "new", "updated"),
        (3, "new", "inserted"),
    ]
    rerun_df = upsert(merged_df, incoming_df, layer)
    assert_same_table(
        rerun_df.select(schemas.SILVER.names), merged_df.select(schemas.SILVER.names)
    )


def test_mean_shift_changes_imputed_price_of_untouched_listing(spark):
    recent = {"load_timestamp": utc(2026, 1, 1)}
    rows = [
        {"price": "1000"},
        {},
        {"listing_id": 1, "price": "1000", "city": "Graz", **recent},
    ]
    bronze = make_bronze_df(spark, [*rows, {"price": "9000", **recent}])
    changes_df = audit.changes_since(bronze, utc(2026, 1, 1), 2026)
    assert [row for row in collect_sorted_rows(changes_df) if row[-1]] == [
        ("resent", "city", 1, 1),
        ("resent", "country", 1, 1),
        ("untouched", "price", 1, 1),
    ]
