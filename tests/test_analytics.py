"""Test iterative and approximate analytics against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from dormer.analytics import estimates, price_index
from dormer.analytics.outliers import sigma_clip_by_city
from dormer.analytics.price_index import compute_quarterly_index
from dormer.analytics.relistings import find_relisting_groups
from dormer.dashboard.prices import quantiles_per_m2
from dormer.gold.star import Star
from dormer.sources.exports import read_bronze, read_silver
from tests.support import make_bronze_df, collect_sorted_rows, run_sql, make_silver_df


def _compute_reference_sigma_clipping(silver):
    prices_by_city = defaultdict(list)
    for city, price in collect_sorted_rows(
        silver.select("city", "price_per_m2").dropna()
    ):
        if price > 0:
            prices_by_city[city].append(price)
    for city, prices in prices_by_city.items():
        inliers, iterations = np.array(prices), 0
        while np.any(
            is_outlier := abs((x := np.log(inliers)) - x.mean()) > 3 * x.std() + 1e-9
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        num_outliers = len(prices) - len(inliers)
        yield city, len(
            inliers
        ), num_outliers, iterations, inliers.min(), inliers.max(), pytest.approx(
            inliers.mean()
        )


def test_sigma_clipping_matches_reference_on_sample_export(spark, data_dir):
    silver = read_silver(spark, data_dir)
    assert collect_sorted_rows(sigma_clip_by_city(silver)) == list(
        _compute_reference_sigma_clipping(silver)
    )


@pytest.mark.parametrize("bin_width", [2**-14, 0.5])
def test_sigma_clipping_is_independent_of_bin_width(spark, any_size, bin_width):
    rng = random.Random(4)
    prices_by_city = {
        "heavy tails": [1000 * math.exp(rng.gauss(0, 0.4) ** 3) for _ in range(300)],
        "one per round": [1000.0] * 60
        + [1000 * math.exp(3.0**n) for n in range(-12, 6)],
        "exactly on the limit": [1000.0] * 9 + [5000.0],
        "constant": [1234.56] * 50,
        "": [1.0, None, 0.0, -1.0],
        None: [1.0],
    }
    rows = (
        {"city": city, "price_per_m2": p}
        for city, prices in prices_by_city.items()
        for p in prices
    )
    silver = make_silver_df(spark, rows)
    assert collect_sorted_rows(sigma_clip_by_city(silver, bin_width=bin_width)) == list(
        _compute_reference_sigma_clipping(silver)
    )


@pytest.fixture(params=["few quarters", "many quarters"])
def either_solver(request, monkeypatch):
    if request.param == "many quarters":
        monkeypatch.setattr(price_index, "_QUARTERS_IN_ONE_SCAN", 0)


def test_price_index_matches_dummy_variable_least_squares(
    spark, data_dir, either_solver
):
    silver = read_silver(spark, data_dir)
    columns = [
        "city",
        "year(listing_date) * 4 + quarter(listing_date)",
        "ln(price_per_m2)",
    ]
    cities, quarters, log_prices = zip(
        *collect_sorted_rows(silver.selectExpr(*columns).toDF(*"cql").dropna())
    )
    dummies = [
        np.equal.outer(values, np.unique(values)) for values in (quarters, cities)
    ]
    effects = np.linalg.lstsq(np.hstack(dummies), log_prices)[0][: dummies[0].shape[1]]

    _, _, listing_counts, index = zip(
        *collect_sorted_rows(compute_quarterly_index(silver))
    )
    assert listing_counts == tuple(dummies[0].sum(axis=0))
    assert index == pytest.approx(100 * np.exp(effects - effects[0]), rel=1e-9)


def test_price_index_links_quarters_by_city_and_is_null_when_disconnected(
    spark, either_solver
):
    chain = [
        ("a", 1, 10),
        ("a", 4, 20),
        ("b", 4, 900),
        ("b", 7, 450),
        ("c", 7, 1),
        ("c", 10, 3),
    ]
    sales = [(city, date(2020, month, 1), price) for city, month, price in chain]
    sales += [("island", date(year, 1, 1), 5) for year in (2021, 9999)]
    rows = (dict(zip(("city", "listing_date", "price_per_m2"), sale)) for sale in sales)
    index = [
        row[-1]
        for row in collect_sorted_rows(
            compute_quarterly_index(make_silver_df(spark, rows))
        )
    ]
    assert index == pytest.approx([100, 200, 100, 300, None, None])


def test_price_index_uses_single_quarter_as_base_period(spark):
    sale = {"city": "a", "listing_date": date(2020, 2, 1), "price_per_m2": 5}
    assert collect_sorted_rows(
        compute_quarterly_index(make_silver_df(spark, [sale]))
    ) == [(2020, 1, 1, 100)]


def test_relistings_are_grouped_across_price_changes(spark, any_size):
    location = {"city": "Graz", "neighborhood": "Lend"}
    listing = {**location, "surface_m2": 70, "floor": 2, "year_built": 1990}
    ids_by_price = {"1000": [5], "1e3 EUR": [9], "2000": [9, 2, 7], "3000": [8, 8]}
    rows = [
        listing | {"listing_id": n, "price": p}
        for p, ids in ids_by_price.items()
        for n in ids
    ]
    rows_without_signature = [
        listing | {"listing_id": n, "price": "1000", "surface_m2": 9999}
        for n in (20, 21)
    ]
    groups = find_relisting_groups(make_bronze_df(spark, rows + rows_without_signature))
    assert collect_sorted_rows(groups) == [
        (listing_id, 2, 4) for listing_id in (2, 5, 7, 9)
    ]


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, data_dir
):
    bronze = read_bronze(spark, data_dir)
    exact_sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT listing_id),
            count(DISTINCT (trim(city, ' '), lower(trim(neighborhood, ' '))))
                FILTER (trim(city, ' ') != '' AND trim(neighborhood, ' ') != '')
        FROM (SELECT *, strftime(load_timestamp, '%Y-%m') AS month FROM raw_listings)
        GROUP BY ROLLUP (month)
    """
    estimated = collect_sorted_rows(estimates.estimate_distinct_by_month(bronze))
    for actual, expected in zip(
        estimated, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)

    with_duplicates = collect_sorted_rows(
        estimates.estimate_distinct_by_month(bronze.union(bronze).repartition(5))
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in estimated]


def test_frequent_locations_include_exact_threshold_and_exclude_long_tail(spark):
    locations = [("Graz", " Lend")] * 4 + [("Graz", "Gries")] * 3 + [("Graz", " ")] * 50
    locations += [(f"town {n}", "center") for n in range(1993)]
    bronze = make_bronze_df(
        spark,
        (
            {"city": city, "neighborhood": neighborhood}
            for city, neighborhood in locations
        ),
    )
    assert collect_sorted_rows(estimates.find_frequent_locations(bronze)) == [
        ("Graz", "lend", 4, 2000)
    ]


def test_quantile_rank_error_is_within_one_percent(spark, data_root):
    star = Star.exported(spark, str(data_root / "sf0.1"))
    groups = defaultdict(list)
    prices_df = star.listings("price_per_m2", "country").dropna(subset="price_per_m2")
    for price, country in collect_sorted_rows(prices_df):
        groups["all", None].append(price)
        groups["country", country].append(price)

    actual = collect_sorted_rows(quantiles_per_m2(star))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(p) for group, p in groups.items()
    }
    for scope, country, count, *quantiles in actual:
        for probability, value in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count + 1), count)
            assert (
                groups[scope, country][min_rank - 1]
                <= value
                <= groups[scope, country][max_rank - 1]
            )
