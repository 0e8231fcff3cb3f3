"""Tests for generic operators against reference implementations, on skewed and degenerate input."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dormer.operators import repeats
from dormer.operators.components import connected_components
from dormer.operators.lookup import lookup, lookup_all
from dormer.operators.medians import compute_medians
from dormer.operators.modes import compute_modes
from dormer.operators.ordering import number_rows
from dormer.operators.series import build_validity_periods, detect_value_changes
from dormer.operators.sizing import estimated_bytes
from dormer.sources.scratch import materialize
from tests.support import (
    assert_same_table,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    table,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return materialize(spark.range(60_000, numPartitions=8).selectExpr(key_expr, "id"))


@pytest.fixture(scope="module")
def answers(spark):
    return materialize(
        spark.range(0, 50_000, 2).selectExpr("id AS key", "-id AS answer")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_size, skewed, answers, how):
    assert_same_table(
        lookup(skewed, answers, ["key"], how), skewed.join(answers, "key", how)
    )


@pytest.mark.parametrize("limit", ["-1", "1", "1k", "100k", "10m"])
def test_lookup_all_matches_plain_joins_at_any_broadcast_threshold(
    spark, skewed, answers, limit
):
    id_lookup_df = answers.toDF("id", "other")
    expected_df = skewed.join(answers, "key", "left").join(id_lookup_df, "id", "left")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = lookup_all(skewed, {("key",): answers, ("id",): id_lookup_df})
        assert_same_table(joined_df, expected_df.select(joined_df.columns))


def test_lookup_spreads_hot_keys_across_partitions_instead_of_broadcasting(
    spark, as_if_large, skewed, answers
):
    joined_df = lookup(skewed.repartition(32, "id"), answers, ["key"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert (
        max(row_count for _, row_count in collect_sorted_rows(partition_counts_df))
        < 60_000 / 4
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_lookup_uses_shuffled_hash_join_just_above_broadcast_threshold(
    spark, skewed, answers
):
    conf = {"spark.sql.autoBroadcastJoinThreshold": str(estimated_bytes(answers) - 1)}
    with settings(spark, conf):
        joined_df = lookup(skewed, answers, ["key"])
        assert "ShuffledHashJoin" in get_executed_plan(joined_df)
        assert_same_table(joined_df, skewed.join(answers, "key", "left"))


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, skewed):
    compressed_df = materialize(
        spark.range(2000).selectExpr("id AS key", "repeat('x', 10000) AS answer")
    )
    assert estimated_bytes(compressed_df) < 1 << 20
    plan = get_executed_plan(lookup(skewed, compressed_df, ["key"]))
    assert "ShuffledHashJoin" in plan


@pytest.mark.parametrize("most_words, fewest_singles", [(1 << 20, 3800), (1, 0)])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, most_words, fewest_singles
):
    monkeypatch.setattr(repeats, "_MOST_WORDS", most_words)
    keys = [*range(-1000, 4000), *range(-1000, 0), None, None]
    df = table(spark, "key bigint", ((key,) for key in keys))
    unique_df, possible_duplicates_df = repeats.split_unique_keys(df, "key")
    assert_same_table(unique_df.union(possible_duplicates_df), df)
    unique_keys = {key for (key,) in collect_sorted_rows(unique_df)}
    assert unique_keys <= set(range(4000)) and len(unique_keys) >= fewest_singles


@pytest.mark.parametrize("long_series", [False, True])
def test_validity_periods_group_consecutive_equal_values(
    spark, as_if_large, long_series
):
    rng = random.Random(3)
    series = {
        0: [None, *rng.choices([None, 1, 2], k=60), *[7] * 90, 1],
        1: [1, 1],
        2: [1],
    }
    expected = []
    for key, values in series.items():
        starts = [
            next(run) for _, run in groupby(range(len(values)), values.__getitem__)
        ]
        periods = enumerate(zip(starts, [*starts[1:], None]), 1)
        expected += [
            (key, version, start, end, values[start])
            for version, (start, end) in periods
        ]
    points = (
        (key, *point) for key, values in series.items() for point in enumerate(values)
    )
    series_df = table(spark, "key int, time int, value int", points)
    periods_df = build_validity_periods(series_df, long_series=long_series)
    assert (
        collect_sorted_rows(
            periods_df.select("key", "version_no", "valid_from", "valid_to", "value")
        )
        == expected
    )


def test_lookup_supports_null_safe_join(spark, any_size):
    df = table(spark, "key string", [("a",), (None,)])
    lookup_df = table(spark, "key string, answer int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"], null_safe=True)) == [
        ("a", 1),
        (None, 2),
    ]


@pytest.mark.parametrize("few_values", [False, True])
def test_medians_are_exact(spark, any_size, few_values):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 3.0, 8.0],
        "constant": [7.5] * 100,
        "signs": [-1e300, -0.5, -0.0, 0.0, 0.5, 1e-300, 1e300, 2.0],
        "spread": [rng.lognormvariate(8, 1) for _ in range(3000)],
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(2000)] + [1001.0],
        None: [-rng.random() for _ in range(501)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    source_df = table(spark, "name string, x double", [*rows, ("no values", None)])
    actual = collect_sorted_rows(
        compute_medians(source_df, ["name"], "x", few_values=few_values)
    )
    assert Counter(actual) == Counter(
        (n, len(v), statistics.median(v)) for n, v in groups.items()
    )


def test_median_without_grouping_keys(spark, any_size):
    df = spark.range(100_000, 101_000).toDF("x")
    assert collect_sorted_rows(compute_medians(df, [], "x")) == [(1000, 100_499.5)]
    assert collect_sorted_rows(compute_medians(df.filter("x < 0"), [], "x")) == []


def test_modes_break_ties_by_code_point(spark):
    rows = [(1, "b"), (1, "b"), (1, "a"), (1, None), (2, "🌳"), (2, "～"), (3, None)]
    modes_df = compute_modes(
        table(spark, "key int, vote string", rows), ["key"], "vote"
    )
    assert collect_sorted_rows(modes_df) == [
        (1, "b", 2, 3, 2, False),
        (2, "～", 1, 2, 2, True),
    ]


def test_number_rows_is_dense_and_ordered_with_skewed_prefix(spark, any_size):
    rows = [("France", f"town {n}") for n in range(3000)] + [
        (None, "x"),
        ("", None),
        ("", ""),
    ]
    source_df = table(spark, "country string, city string", rows)
    numbered_df = number_rows(source_df, ["country", "city"], "key", first=10)
    assert collect_sorted_rows(numbered_df) == [
        (key, *row) for key, row in enumerate(collect_sorted_rows(source_df), 10)
    ]


def test_value_changes_match_with_and_without_series_slicing(spark, as_if_large):
    rng = random.Random(2)
    lengths = {1: 1, 2: 3000, 3: 2, 4: 40}
    points = [
        (k, t, rng.choice([1, 1, 2])) for k, n in lengths.items() for t in range(n)
    ]
    series_df = table(spark, "key int, time int, value double", points)

    change_counts = Counter()
    expected = []
    for (key, previous_time, old_value), (next_key, time, new_value) in zip(
        points, points[1:]
    ):
        if key == next_key and old_value != new_value:
            change_counts[key] += 1
            expected.append(
                (key, time, previous_time, old_value, new_value, change_counts[key])
            )
    assert (
        collect_sorted_rows(detect_value_changes(series_df, long_series=True))
        == expected
    )
    assert (
        collect_sorted_rows(detect_value_changes(series_df, long_series=False))
        == expected
    )


def _compute_reference_components(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    labels = {}
    for start in sorted(adjacency):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier.extend(adjacency[node])
    return sorted(labels.items())


def test_connected_components_on_path_star_and_random_graphs(spark, any_size):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((node, node + 1) for node in range(-100, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**62, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    components_df = connected_components(table(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(components_df) == _compute_reference_components(edges)
