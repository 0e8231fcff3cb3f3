"""Boundary-value tests for row-level parsers and business rules."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dormer.functions import listing, numbers, parsing, text
from dormer.functions.fingerprints import fingerprint
from tests.support import collect_sorted_rows, table, utc


def evaluate_formula(spark, expr, inputs, schema="value string"):
    """Evaluate a column expression for each input and return the results in input order."""
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(inputs)]
    results_df = table(spark, f"position int, {schema}", rows).select("position", expr)
    return [result for _, result in collect_sorted_rows(results_df)]


def check(spark, expr, cases, schema="value string"):
    assert dict(zip(cases, evaluate_formula(spark, expr, cases, schema))) == cases


def test_parse_valid_price(spark):
    valid = {
        "387809 EUR": 387809,
        "1000": 1000,
        " 7000 ": 7000,
        "2.5e5": 250000,
        "+1e3": 1000,
    }
    invalid = [
        None,
        "",
        "999.99",
        "-5",
        "1200EUR",
        "1200 eur",
        "1,000",
        "95000d",
        "NaN",
        "Infinity",
    ]
    edge_cases = ["1e999", "5000\t", "5000\n", "0x1p20", "9" * 5000 + "x"]
    check(
        spark,
        parsing.parse_valid_price("value"),
        valid | dict.fromkeys(invalid + edge_cases),
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE dN\t", max_size=7), min_size=50, max_size=200))
def test_parse_decimal_matches_python_float(spark, texts):
    def parse_float(raw_value):
        try:
            number = (
                float(raw_value) if re.fullmatch(r"[-+.eE0-9 ]+", raw_value) else None
            )
        except ValueError:
            return None
        return None if number in (float("inf"), float("-inf")) else number

    assert evaluate_formula(spark, parsing.parse_decimal("value"), texts) == [
        parse_float(t) for t in texts
    ]


def test_parse_integer_rejects_overflow_and_non_integers(spark):
    cases = {
        " +12 ": 12,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.0": None,
        "1e2": None,
    }
    check(spark, parsing.parse_integer("value", "int"), cases)


def test_listing_date(spark):
    valid_dates = ["2022-06-05", "05/06/2022", "05.06.2022", "05-06-2022"]
    invalid_dates = [
        None,
        "",
        "31/02/2022",
        "06/25/2022",
        "2022/06/05",
        "5/6/2022",
        " 2022-06-05",
    ]
    cases = {
        **dict.fromkeys(valid_dates, date(2022, 6, 5)),
        **dict.fromkeys(
            [*invalid_dates, "29.02.1900", "05x06x2022", "0000-01-01", "2022-06-05\n"]
        ),
        "29.02.2000": date(2000, 2, 29),
        "01/01/0001": date(1, 1, 1),
    }
    check(spark, parsing.listing_date("value"), cases)


def test_standard_type(spark):
    cases = {
        " APT": "apartment",
        "villa ": "villa",
        "Loft": "loft",
        "apt\t": "apt\t",
        None: None,
    }
    check(spark, listing.standard_type("value"), cases)


def test_year_range(spark):
    cases = {2020: "2020+", 2019: "2010-2019", 2000: "2000-2009", 1990: "1990-1999"}
    cases |= dict.fromkeys([1989, None], "before-1990")
    check(spark, listing.year_range("year"), cases, "year int")


def test_surface_range(spark):
    cases = {
        9999: "large",
        150.5: "large",
        150: "medium-large",
        100: "medium",
        50: "small",
    }
    check(
        spark,
        listing.surface_range("surface"),
        cases | {None: "small"},
        "surface double",
    )


@pytest.mark.parametrize(
    ("kind", "kept", "rejected"),
    [
        ("studio", [15, 60], [14.9, 60.1]),
        ("apartment", [30, 300], [29, 301]),
        ("duplex", [50, 350], [49, 351]),
        ("house", [60, 600], [59, 601]),
        ("villa", [80, 800], [79, 801]),
        ("penthouse", [80, 500], [79, 501]),
        ("apt", [1000, -5], [9999]),
        (None, [5], [9999, None]),
    ],
)
def test_nullify_implausible_surface(spark, kind, kept, rejected):
    cases = {(kind, size): size for size in kept} | {
        (kind, size): None for size in rejected
    }
    check(
        spark,
        listing.nullify_implausible_surface("size", "kind"),
        cases,
        "kind string, size double",
    )


def test_nullify_implausible_rooms(spark):
    cases = {
        ("studio", 2): 2,
        ("studio", 2.5): None,
        ("villa", -1): -1,
        ("apt", 40): 40,
    }
    check(
        spark,
        listing.nullify_implausible_rooms("rooms", "kind"),
        cases,
        "kind string, rooms double",
    )


def test_price_per_m2_rounds_half_up_and_avoids_division_by_zero(spark):
    cases = {
        (100000, 33): 3030.3,
        (1005, 1000): 1.01,
        (1, 0): None,
        (1, -5): None,
        (None, 1): None,
    }
    check(
        spark, listing.price_per_m2("price", "size"), cases, "price double, size double"
    )


def test_floor_to_bin_assigns_boundary_values_to_upper_bin(spark):
    cases = {25: 25, 24.999: 0, 0: 0, -3: -25, -25: -25, None: None}
    check(spark, numbers.floor_to_bin("value", 25), cases, "value double")
    with pytest.raises(ValueError, match="positive width"):
        numbers.floor_to_bin("value", 0)


def test_to_utc_date_before_and_after_epoch(spark):
    cases = {
        utc(1969, 12, 31, 23): date(1969, 12, 31),
        utc(2026, 1, 1): date(2026, 1, 1),
    }
    check(spark, numbers.to_utc_date("moment"), cases, "moment timestamp")


def test_match_key_normalizes_case_accents_and_encoding(spark):
    # The third spelling is intentional mojibake: UTF-8 decoded as Latin-1.
    spellings = [
        "DÜSSEL-DORF",
        "Du\u0308ssel\xa0dorf\t",
        "DÃ¼ssel  dorf",
        " dussel.dorf",
    ]
    expr = text.build_match_key(text.clean_text(F.col("value")))
    check(spark, expr, dict.fromkeys(spellings, "dussel dorf") | {"河畔": "河畔"})


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    distinct_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = table(spark, "one string, other string", distinct_rows * 2)
    assert df.select(fingerprint(df.columns)).distinct().count() == len(distinct_rows)
