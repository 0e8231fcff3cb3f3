"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from dormer.catalog import QUERIES, VISUALS
from dormer.gold.build import build_fact
from dormer.gold.dimensions import DIMENSIONS, LOCATION, build_dimension
from dormer.gold.star import Star
from dormer.silver import audit, fills
from dormer.silver.build import clean
from dormer.sources.exports import read_bronze, read_silver
from dormer.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    make_bronze_df,
    get_executed_plan,
    settings,
    count_shuffled_rows,
    make_silver_df,
    utc,
)

# The JVM does not JIT-compile larger methods, which makes a stage several times slower.
JIT_METHOD_SIZE_LIMIT = 8000

QUANTILE_QUERIES = ("median_per_m2", "quantiles_per_m2", "dearest_cities", "whole_page")


def test_silver_shuffles_once_after_partial_deduplication(spark, data_dir):
    plan = get_executed_plan(clean(read_bronze(spark, data_dir), 2026))
    (shuffle,) = re.finditer(r" Exchange (\w+\(\w+)", plan)
    assert shuffle[1] == "hashpartitioning(listing_id"
    assert re.search(r"WindowGroupLimit .* Partial", plan[shuffle.end() :])
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_silver_ranks_rows_once_with_large_lookups(spark, as_if_large, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(fills, "materialize", materialize_spy)
    plans.append(get_executed_plan(clean(make_bronze_df(spark, [{}]), 2026)))
    assert "".join(plans).count("Window [row_number") == 1


@pytest.mark.parametrize(
    "name", [name for name in VISUALS if name not in QUANTILE_QUERIES]
)
def test_facts_are_aggregated_before_joining_large_dimension(
    spark, as_if_large, data_dir, name
):
    plan = get_executed_plan(VISUALS[name](Star.exported(spark, data_dir)))
    *fragments_above_scans, _ = re.split(r"FileScan .*mart_fact.*", plan)
    assert fragments_above_scans
    for fragment in fragments_above_scans:
        below_exchange = fragment.rpartition("Exchange")[2]
        assert re.search(r"HashAggregate.*partial_", below_exchange)


@pytest.mark.parametrize(
    "name",
    [
        "silver_canonical_types",
        "joint_imputation",
        "learned_price_fill",
        "bronze_typing",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, capsys, name):
    result = QUERIES[name](spark, data_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("name", VISUALS)
def test_visuals_avoid_expensive_joins_and_python_udfs(spark, data_dir, name):
    plan = get_executed_plan(VISUALS[name](Star.exported(spark, data_dir)))
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_visual_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    star = (
        Star.exported(spark, data_dir)
        .between("price", 1, 2)
        .among("country", ["Spain"])
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(VISUALS["mean_by_city"](star))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "location_key:bigint,country:string,city:string",
        "location_key:bigint,price:double",
    ]
    assert "LessThanOrEqual(price,2.0)" in plan and "EqualTo(country,Spain)" in plan


@pytest.mark.parametrize(
    "name", ["city_summary", "kpi_overview", "listings_by_type", "price_histogram"]
)
def test_totals_and_subtotals_reuse_exchange(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    result.collect()
    assert "ReusedExchange" in get_executed_plan(result)


def test_large_dimension_key_assignment_avoids_single_partition(
    spark, as_if_large, data_dir
):
    dimension_df = build_dimension(read_silver(spark, data_dir), LOCATION)
    assert len(dimension_df.inputFiles()) == 8
    assert "SinglePartition" not in get_executed_plan(dimension_df)


def test_large_dimension_join_shuffles_only_facts_with_rare_keys(spark):
    cities = [*["Graz", "Linz"] * 1500, *(f"Town {i}" for i in range(1000)), None]
    location = {"country": "Austria", "neighborhood": "center"}
    silver = materialize(
        make_silver_df(spark, ({"city": city, **location} for city in cities))
    )
    dimension_dfs = {d: materialize(build_dimension(silver, d)) for d in DIMENSIONS}
    expected = build_fact(silver, dimension_dfs).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        fact_df = build_fact(silver, dimension_dfs)
        assert 0 < count_shuffled_rows(fact_df, "listing_id") <= 1001
        assert_same_table(fact_df, expected)


def test_large_build_diff_materializes_only_duplicate_listings(spark, monkeypatch):
    recent = {
        "load_timestamp": utc(2026, 2, 1),
        "neighborhood": "east",
        "price": "9000",
    }
    rows = [
        {"city": f"Town {n % 500}", "neighborhood": "west" * (n < 250)}
        for n in range(2000)
    ]
    rows += [
        {"listing_id": n, "city": f"Town {n % 500}", **recent}
        for n in range(1951, 2051)
    ]
    bronze = materialize(make_bronze_df(spark, rows))
    expected = audit.changes_since(bronze, utc(2026, 1, 1), 2026).toArrow()
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    monkeypatch.setattr(fills, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert_same_table(audit.changes_since(bronze, utc(2026, 1, 1), 2026), expected)
    assert 50 <= sum(df.count() for df in materialized_dfs) < 200
