"""Tests for dashboard visuals against hand-computed results for a seven-listing star schema."""

import pytest

from dormer import schemas
from dormer.catalog import VISUALS
from dormer.dashboard import prices
from dormer.gold.star import Star
from tests.support import collect_sorted_rows, write_export

LOCATIONS = [
    (1, "FR", "Nice", "a"),
    (2, "FR", "Nice", "b"),
    (3, "FR", "Lyon", "a"),
    (4, "AT"),
]
PROPERTIES = [
    (1, "house", "New", "gas", "YES", "A"),
    (2, "villa", "Old", "gas", None, "A"),
]
DATES = [(1, None, 2020, 1, 1, 1), (2, None, 2020, 12, 1, 4), (3, None, 2021, 1, 1, 1)]

FACT_COLUMNS = (
    "location_key property_key date_key price surface_m2 price_per_m2 property_age"
)
FACTS = [
    (1, 1, 1, 50_000, 25, 10, 10),
    (2, 1, 2, 100_000, 50, 20, 20),
    (2, 2, 3, 150_000, 75, 40, 30),
    (3, 2, 3, 100_000, 50, 20, None),
    (4, 1, 1, 49_999, 24, 5, 60),
    # One row with orphaned foreign keys and one with null foreign keys.
    (9, 9, 9, 30_001, 16, 1, 80),
    (None, None, None, None, None, None, None),
]

EXPECTED = {
    "headline_figures": [
        ("all", None, 7, 80_000, 40),
        ("country", "AT", 1, 49_999, 24),
        ("country", "FR", 4, 100_000, 50),
        ("country", None, 2, 30_001, 16),
    ],
    "country_split": [("AT", 1, 1 / 7), ("FR", 4, 4 / 7), (None, 2, 2 / 7)],
    "type_split": [
        ("all", None, "house", 3, 3 / 7),
        ("all", None, "villa", 2, 2 / 7),
        ("all", None, None, 2, 2 / 7),
        ("country", "AT", "house", 1, 1),
        ("country", "FR", "house", 2, 0.5),
        ("country", "FR", "villa", 2, 0.5),
        ("country", None, None, 2, 1),
    ],
    "mean_by_country": [
        ("all", None, "AT", 1, 49_999),
        ("all", None, "FR", 4, 100_000),
        ("all", None, None, 1, 30_001),
        ("type", "house", "AT", 1, 49_999),
        ("type", "house", "FR", 2, 75_000),
        ("type", "villa", "FR", 2, 125_000),
        ("type", None, None, 1, 30_001),
    ],
    "mean_by_city": [("Lyon", 1, 100_000), ("Nice", 3, 100_000), (None, 2, 40_000)],
    "mean_by_quarter": [
        (2020, 1, 2, 49_999.5),
        (2020, 4, 1, 100_000),
        (2021, 1, 2, 125_000),
        (None, None, 2, 30_001),
    ],
    "distribution": [
        (0, 2, 2 / 6),
        (50_000, 1, 1 / 6),
        (100_000, 2, 2 / 6),
        (150_000, 1, 1 / 6),
    ],
    "median_per_m2": [
        ("all", None, 6, 15),
        ("country", "AT", 1, 5),
        ("country", "FR", 4, 20),
        ("country", None, 1, 1),
    ],
    # The 12-month window for January 2021 excludes January 2020, though it is only two rows back.
    "monthly_city_trend": [
        ("Lyon", 2021, 1, 1, 20, 20, None),
        ("Nice", 2020, 1, 1, 10, 10, None),
        ("Nice", 2020, 12, 1, 20, 15, None),
        ("Nice", 2021, 1, 1, 40, 30, 4),
    ],
    "surface_distribution": [
        (0, 2, 2 / 6),
        (25, 1, 1 / 6),
        (50, 2, 2 / 6),
        (75, 1, 1 / 6),
    ],
    "rating_split": [("A", 5, 5 / 7), (None, 2, 2 / 7)],
    "mean_age": [
        ("all", None, 7, 40),
        ("type", "house", 3, 30),
        ("type", "villa", 2, 30),
        ("type", None, 2, 80),
    ],
    "share_with_parking": [
        ("all", None, 7, 3, 3 / 7),
        ("condition", "New", 3, 3, 1),
        ("condition", "Old", 2, 0, 0),
        ("condition", None, 2, 0, 0),
    ],
    "city_table": [
        ("all", None, "Lyon", 1, 100_000, 50, 20),
        ("all", None, "Nice", 3, 100_000, 50, 70 / 3),
        ("all", None, None, 3, 40_000, 20, 3),
        ("condition", "New", "Nice", 2, 75_000, 37.5, 15),
        ("condition", "New", None, 1, 49_999, 24, 5),
        ("condition", "Old", "Lyon", 1, 100_000, 50, 20),
        ("condition", "Old", "Nice", 1, 150_000, 75, 40),
        ("condition", None, None, 2, 30_001, 16, 1),
    ],
}


@pytest.fixture
def star(spark, tmp_path):
    def to_records(columns, rows):
        return [dict(zip(columns, row)) for row in rows]

    tables = {
        "mart_fact": to_records(FACT_COLUMNS.split(), FACTS),
        "mart_location": to_records(schemas.DIM_LOCATION.names, LOCATIONS),
        "mart_property": to_records(schemas.DIM_PROPERTY.names, PROPERTIES),
        "mart_date": to_records(schemas.DIM_DATE.names, DATES),
    }
    return Star.exported(spark, write_export(tmp_path, tables))


@pytest.mark.parametrize("name", EXPECTED)
def test_visual_returns_expected_rows(any_size, star, name):
    assert collect_sorted_rows(VISUALS[name](star)) == EXPECTED[name]


def test_city_ranking_breaks_median_ties_by_name(star):
    assert collect_sorted_rows(prices.dearest_cities(star, min_listings=1)) == [
        ("FR", 1, "Lyon", 1, 20),
        ("FR", 2, "Nice", 3, 20),
    ]


def test_slicer_summary_distinguishes_unset_filter_from_null(star):
    summary_df = VISUALS["slicer_summary"](star).filter(
        "NOT by_type AND NOT by_condition"
    )
    assert collect_sorted_rows(
        summary_df.select("by_country", "country", "listings", "parking_share")
    ) == [
        (False, None, 7, 3 / 7),
        (True, "AT", 1, 1),
        (True, "FR", 4, 0.5),
        (True, None, 2, 0),
    ]


def test_price_page_range_filter_is_inclusive(any_size, star):
    filtered_star = star.between("price", 50_000, 100_000).among(
        "property_type", ["house"]
    )
    assert collect_sorted_rows(prices.whole_page(filtered_star)) == [
        ("city", "Nice", 2, 75_000),
        ("country", "FR", 2, 75_000),
        ("histogram", "100000", 1, 0.5),
        ("histogram", "50000", 1, 0.5),
        ("median_m2", "all", 2, 15),
        ("trend", "2020-Q1", 1, 50_000),
        ("trend", "2020-Q4", 1, 100_000),
    ]
