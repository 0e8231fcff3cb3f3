"""Tests for the ML jobs on holdout data, synthetic ground truth and degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dormer import rules
from dormer.defaults import RECENT_SINCE
from dormer.models import joint
from dormer.models.city_names import resolve_city_names, with_resolved_cities
from dormer.models.joint import impute_multivariate
from dormer.models.predictions import predict_energy_ratings, predict_prices
from dormer.models.segments import assign_segments
from dormer.models.traits import with_features
from dormer.silver import fills
from dormer.silver.build import apply_fills, clean
from dormer.silver.dedup import drop_null_ids, get_latest_versions
from dormer.sources.exports import read_bronze, read_silver
from dormer.sources.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    make_bronze_df,
    collect_sorted_rows,
    make_silver_df,
)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def export(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def awkward(spark):
    outliers = [
        {"price": "1e300", "surface_m2": 10},
        {"price": "1000", "surface_m2": 1e300},
    ]
    return make_bronze_df(spark, generate_edge_case_tables()["raw_listings"] + outliers)


def test_predicted_prices_halve_mean_baseline_error(spark, export):
    predictions_pdf = (
        predict_prices(read_bronze(spark, export), RECENT_SINCE).toPandas().dropna()
    )
    train_pdf = predictions_pdf[~predictions_pdf.held_out]
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]

    def median_relative_error(predicted):
        return np.median(
            abs(predicted - holdout_pdf.given_price) / holdout_pdf.given_price
        )

    assert (
        median_relative_error(holdout_pdf.predicted_price)
        <= median_relative_error(train_pdf.given_price.mean()) / 2
    )


def test_predicted_ratings_beat_mode_baseline_and_are_mostly_within_one_grade(
    spark, export
):
    predictions_pdf = (
        predict_energy_ratings(read_bronze(spark, export), RECENT_SINCE)
        .toPandas()
        .dropna()
    )
    train_pdf = predictions_pdf[~predictions_pdf.held_out]
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    grade_errors = abs(
        holdout_pdf.predicted_rating.map(ord) - holdout_pdf.given_rating.map(ord)
    )
    mode_rating = train_pdf.given_rating.mode()[0]
    assert (grade_errors == 0).mean() >= 1.5 * (
        holdout_pdf.given_rating == mode_rating
    ).mean()
    assert (grade_errors <= 1).mean() >= 0.85


@pytest.mark.parametrize(
    ("predict", "column", "forged"),
    [
        (predict_prices, "price", "77777"),
        (predict_energy_ratings, "energy_rating", "A"),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, data_dir, predict, column, forged
):
    bronze_df = read_bronze(spark, data_dir)
    is_holdout = F.col("load_timestamp") >= F.lit(RECENT_SINCE)
    altered_df = bronze_df.withColumn(
        column, F.when(is_holdout, forged).otherwise(F.col(column))
    )
    original_predictions_df, altered_predictions_df = (
        predict(df, RECENT_SINCE) for df in (bronze_df, altered_df)
    )
    label_column = original_predictions_df.columns[2]
    assert_same_table(
        original_predictions_df.drop(label_column),
        altered_predictions_df.drop(label_column),
    )


@pytest.mark.parametrize(
    "history", ["load_timestamp IS NOT NULL", "year(load_timestamp) = 2026"]
)
def test_edge_case_rows_get_predictions_even_without_training_data(
    any_size, awkward, history
):
    bronze_df = awkward.where(history)
    prices = predict_prices(bronze_df, RECENT_SINCE).toPandas().predicted_price
    ratings = (
        predict_energy_ratings(bronze_df, RECENT_SINCE).toPandas().predicted_rating
    )
    assert len(prices) == len(ratings) == drop_null_ids(bronze_df).count()
    assert np.isfinite(prices).all() and (prices > 0).all()
    assert ratings.isin(rules.ENERGY_RATINGS).all()


def test_multivariate_imputation_beats_fixed_rules_on_masked_values(spark, data_dir):
    listings_df = materialize(get_latest_versions(read_bronze(spark, data_dir)))
    fill_rules = [
        fills.surface(),
        fills.rooms(),
        fills.build_bathrooms_rule(),
        fills.year_built(),
        fills.price(),
    ]
    columns = [rule.column for rule in fill_rules]
    masked_df = listings_df.withColumns(
        {
            c: F.expr(f"IF(pmod(hash(listing_id, '{c}'), 8) = 0, NULL, {c})")
            for c in columns
        }
    )
    ground_truth_pdf, observed_pdf, multivariate_pdf, rule_based_pdf = (
        df.select("listing_id", *columns).toPandas().set_index("listing_id")
        for df in (
            with_features(listings_df, 2026),
            with_features(masked_df, 2026),
            impute_multivariate(masked_df, 2026),
            apply_fills(masked_df, fill_rules),
        )
    )

    def mean_absolute_log_error(imputed_pdf):
        return (
            np.log1p(imputed_pdf.clip(0))
            .sub(np.log1p(ground_truth_pdf))
            .abs()[observed_pdf.isna()]
            .mean()
        )

    error_ratios = mean_absolute_log_error(multivariate_pdf) / mean_absolute_log_error(
        rule_based_pdf
    )
    assert (
        error_ratios[["surface_m2", "num_rooms", "num_bathrooms", "price"]] < 0.8
    ).all(), error_ratios
    # year_built is only weakly correlated with the other four columns, so it just must not get worse.
    assert error_ratios["year_built"] < 1.05
    assert multivariate_pdf.notna().all(axis=None)
    assert (
        (multivariate_pdf.loc[observed_pdf.index] == observed_pdf) | observed_pdf.isna()
    ).all(axis=None)


def test_multivariate_imputation_stays_in_range_on_edge_cases(any_size, awkward):
    rows = impute_multivariate(awkward, 2026).collect()
    assert len(rows) == drop_null_ids(awkward).count()
    for row in rows:
        min_surface, max_surface = rules.SURFACE_RANGES.get(
            row.property_type, (10, 2000)
        )
        assert min_surface <= row.surface_m2 <= max_surface
        assert 1 <= row.num_rooms <= rules.ROOM_LIMITS.get(row.property_type, 12)
        assert 1500 <= row.year_built <= 2026 and 1000 <= row.price < float("inf")
        assert (
            "num_bathrooms" not in row.filled or 1 <= row.num_bathrooms <= row.num_rooms
        )


def test_multivariate_imputation_recovers_sparse_column(spark, monkeypatch):
    surfaces = [60 + i * 7 % 201 for i in range(30_000)]
    rows = [{"property_type": "house", "surface_m2": surface} for surface in surfaces]
    for row in rows[::1000]:
        row["price"] = str(4000 * row["surface_m2"])
    bronze_df = materialize(make_bronze_df(spark, rows))
    imputed_pdf = impute_multivariate(bronze_df, 2026).toPandas()
    assert (imputed_pdf.price / imputed_pdf.surface_m2).between(3800, 4200).all()

    monkeypatch.setattr(joint, "_MAX_LEAPS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        impute_multivariate(bronze_df, 2026)


def test_all_null_column_is_not_imputed(spark):
    imputed_df = impute_multivariate(
        make_bronze_df(spark, [{"surface_m2": 80}, {}]), 2026
    )
    assert collect_sorted_rows(imputed_df.select("surface_m2", "price", "filled")) == [
        (80, None, ""),
        (80, None, "surface_m2"),
    ]


def test_segments_are_compact_and_stable(spark, export):
    segments_pdf = assign_segments(read_silver(spark, export)).toPandas()
    points = np.c_[
        np.log(segments_pdf.price_per_m2),
        np.log(segments_pdf.surface_m2),
        segments_pdf.property_age,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = segments_pdf.segment.to_numpy() - 1
    assert set(labels) == set(range(6))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("ages", [[5], [0, 200], [0, 1e-6, 2e-6, 3e-6, 4e-6, 200]])
def test_few_distinct_listings_get_separate_segments(spark, ages):
    base_listing = {"price_per_m2": 1000, "surface_m2": 50}
    silver_df = make_silver_df(
        spark, (base_listing | {"property_age": age} for age in ages * 3 + [201])
    )
    pairs = collect_sorted_rows(
        assign_segments(silver_df).select("property_age", "segment").distinct()
    )
    assert [age for age, _ in pairs] == ages
    assert len({segment for _, segment in pairs} & set(range(1, 7))) == len(ages)


def test_city_names_are_merged_only_with_sufficient_evidence(spark, any_size):
    # Raw spelling -> (country, row count, expected city, match type). Misspellings are intentional.
    cases = {
        "Liège": ("Belgium", 200, "Liège", "same"),
        " Liège ": ("Belgium", 1, "Liège", "same"),
        "LIEGE\t": ("Belgium", 1, "Liège", "variant"),
        "Lie\u0300ge": (None, 1, "Liège", "variant"),
        "LiÃ¨ge": ("Belgium", 1, "Liège", "variant"),
        "Lige": ("belgium", 4, "Liège", "typo"),
        "Lièege": (None, 1, "Liège", "typo"),
        "Lièje": ("Belgium", 1, "Liège", "typo"),
        "Lèige": ("Belgium", 1, "Liège", "typo"),
        "Lig": ("Belgium", 1, "Lig", "same"),
        "Siège": ("Belgium", 40, "Siège", "same"),
        "Liègo": ("Spain", 1, "Liègo", "same"),
        "Zone 11": ("Spain", 90, "Zone 11", "same"),
        "Zone 12": ("Spain", 1, "Zone 12", "same"),
        "Linzz": ("Austria", 90, "Linzz", "same"),
        "Linz": ("Austria", 1, "Linz", "same"),
        "OSEL": ("Poland", 2, "Osel", "variant"),
        "Osel": ("Poland", 1, "Osel", "same"),
        "Usel": ("Poland", 1, "Usel", "same"),
        "Osl": ("Poland", 1, "Osel", "typo"),
        "?": (None, 1, "?", "same"),
        "Y" + "xy" * 1000: (None, 50, "Y" + "xy" * 1000, "same"),
        "Y" + "xy" * 1000 + "z": (None, 1, "Y" + "xy" * 1000, "typo"),
    }
    rows = [
        {"city": raw, "country": c[0]} for raw, c in cases.items() for _ in range(c[1])
    ]
    resolved_df = resolve_city_names(make_bronze_df(spark, [*rows, {"city": " "}, {}]))
    assert collect_sorted_rows(resolved_df) == sorted(
        (raw, *case[2:], case[1]) for raw, case in cases.items()
    )


@pytest.mark.parametrize("loads", [1, 2])
def test_city_resolution_uses_listings_and_neighborhoods_and_ignores_duplicates(
    spark, loads
):
    # Raw spelling -> (listing IDs, neighborhood, expected city). Misspellings are intentional.
    cases = {
        "Hamburg": (range(1000), "Altona", "Hamburg"),
        "Homburg": (range(1000, 1015), "Erbach", "Homburg"),
        "Hanburg": (range(1100, 1115), "Altona", "Hamburg"),
        "Paris": (range(2000, 2040), None, "Paris"),
        "Pairs": ([2100], None, "Paris"),
        "Selpra-sur-Ombe": (range(3000, 3045), None, "Selpra-sur-Ombe"),
        "Sepra-sur-Ombe": ([3100, 3101], None, "Selpra-sur-Ombe"),
        "Velden": ([4000, 4001], None, "Velden"),
        "Welden": ([4001], None, "Velden"),
        "Velten": ([4002], None, "Velten"),
        "Évora": ([5000], None, "Évora"),
        "Ã‰vora": ([5001], None, "Évora"),
        "GieÃŸen": ([None], None, "Gießen"),
        "Łódź": ([6000, 6001], None, "Łódź"),
        "Lodz": ([6002], None, "Łódź"),
    }
    rows = [
        {"listing_id": listing_id, "city": raw, "neighborhood": neighborhood}
        for raw, (listing_ids, neighborhood, _) in cases.items()
        for listing_id in listing_ids
    ]
    resolved_df = resolve_city_names(make_bronze_df(spark, rows * loads)).select(
        "raw_city", "city"
    )
    assert dict(collect_sorted_rows(resolved_df)) == {
        raw: city for raw, (_, _, city) in cases.items()
    }


def test_country_and_neighborhood_are_imputed_from_resolved_city(spark):
    rows = [{"city": "Porto", "neighborhood": "Foz"}] * 5 + [
        {"city": "Prto"},
        {"city": None},
    ]
    silver_df = clean(with_resolved_cities(make_bronze_df(spark, rows)), 2026)
    assert collect_sorted_rows(
        silver_df.select("country", "city", "neighborhood").distinct()
    ) == [
        ("Portugal", "Porto", "foz"),
        ("Unknown", None, "unknown"),
    ]
