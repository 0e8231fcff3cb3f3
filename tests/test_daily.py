"""Tests for the daily pipeline and layer rebuilds, with failures injected at critical points."""

from datetime import datetime, timedelta

import pytest

from dormer.bronze.load import raw_listings
from dormer.gold import build as gold_build
from dormer.gold.star import Star
from dormer.plans import daily
from dormer.plans.checks import check_warehouse
from dormer.plans.published import build_data_dictionary
from dormer.plans.rebuild import rebuild
from dormer.plans.run_log import RunLog, StepFailed
from dormer.silver.build import SILVER_TABLE
from dormer.sources.deliveries import Landing
from dormer.sources.warehouse import Warehouse, register_views
from tests.support import (
    make_bronze_df,
    collect_sorted_rows,
    make_valid_csv_line,
    utc,
    write_delivery,
)

MONDAY, TUESDAY = utc(2026, 7, 6), utc(2026, 7, 7)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    write_delivery(
        tmp_path / "inbox" / "monday.csv",
        [make_valid_csv_line(1), make_valid_csv_line(2), "cut off"],
    )
    return tmp_path / "inbox"


def run_daily_pipeline(inbox, warehouse, run_time, **options):
    landing_zone = Landing(str(inbox))
    return daily.run_day(
        landing_zone, warehouse, run_time, retry_delay=timedelta(0), **options
    )


def history(log):
    return [(event.get("step", "notice"), event["outcome"]) for event in log.events]


def get_snapshot_numbers(warehouse):
    layers = (warehouse.bronze, warehouse.silver, warehouse.gold)
    return [layer.snapshot().number for layer in layers]


def test_daily_run_is_idempotent_and_reports_data_test_failures(inbox, warehouse):
    notifications = []
    assert run_daily_pipeline(
        inbox, warehouse, MONDAY, notify=notifications.append
    ).succeeded
    snapshot_numbers = get_snapshot_numbers(warehouse)
    assert run_daily_pipeline(inbox, warehouse, MONDAY).succeeded
    assert get_snapshot_numbers(warehouse) == snapshot_numbers

    write_delivery(
        inbox / "tuesday.csv",
        [make_valid_csv_line(2, property_type="Loft"), make_valid_csv_line(3)],
    )
    assert (
        run_daily_pipeline(
            inbox, warehouse, TUESDAY, notify=notifications.append
        ).failed_tests
        == 1
    )
    assert [notification["outcome"] for notification in notifications] == [
        "succeeded",
        "failed",
    ]
    report = collect_sorted_rows(daily.build_run_report(warehouse))
    assert len(report) == 29
    assert [row for row in report if row[-1]] == [
        ("accepted_values", "property_type", 1),
        ("rows", "bronze", 5),
        ("rows", "dim_date", 1),
        ("rows", "dim_location", 1),
        ("rows", "dim_property", 2),
        ("rows", "fact_listing", 3),
        ("rows", "silver", 3),
    ]


def test_daily_run_preserves_options_views_and_descriptions(spark, inbox, warehouse):
    rebuild(make_bronze_df(spark, [{}]), warehouse, 2026, country_by_vote=True)
    register_views(warehouse.silver, "kept_silver")
    register_views(warehouse.gold, "kept_gold")
    same_city_lines = [
        make_valid_csv_line(3, city="Ulm", country="Germany"),
        make_valid_csv_line(4, city="Ulm"),
    ]
    write_delivery(inbox / "town.csv", same_city_lines)
    assert run_daily_pipeline(inbox, warehouse, MONDAY).succeeded

    expected = [("Austria", 2), ("Germany", 2)]
    summary_df = spark.table("kept_gold.slicer_summary").filter(
        "NOT (by_type OR by_condition)"
    )
    assert (
        collect_sorted_rows(Star.in_catalog(spark, "kept_gold").totals(["country"]))
        == expected
    )
    assert (
        collect_sorted_rows(
            summary_df.filter("by_country").select("country", "listings")
        )
        == expected
    )
    assert collect_sorted_rows(
        spark.table("kept_gold.gold_checks").groupBy("passed").count()
    ) == [(True, 32)]

    entries = build_data_dictionary(spark, "kept_silver", "kept_gold").collect()
    assert (
        len({(row.table_name, row.description) for row in entries if row.description})
        == 47
    )
    (key_entry,) = (row for row in entries if row[:2] == ("silver", "listing_id"))
    assert (*key_entry[2:4], *key_entry[5:]) == (1, "bigint", "not_null,unique", 4, 0)
    assert (
        "dashboard's" in spark.catalog.getTable("kept_gold.slicer_summary").description
    )


def test_fact_row_count_mismatch_fails_run(inbox, warehouse, monkeypatch):
    build_fact = gold_build.build_fact
    monkeypatch.setattr(
        gold_build, "build_fact", lambda *tables: build_fact(*tables).limit(1)
    )
    result = run_daily_pipeline(inbox, warehouse, MONDAY)
    assert (result.failed_tests, result.succeeded) == (0, False)
    assert result.log.events[-1]["problem"] == "gold fails the row_count of listings"


def test_run_recovers_after_two_interruptions(inbox, warehouse, monkeypatch):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunLog, "record", raise_interrupt)
        run_daily_pipeline(inbox, warehouse, MONDAY)
    assert raw_listings(warehouse.bronze).count() == 3

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(gold_build, "build_fact", raise_interrupt)
        run_daily_pipeline(inbox, warehouse, MONDAY)
    assert not warehouse.gold.snapshot().tables

    assert run_daily_pipeline(inbox, warehouse, MONDAY).succeeded
    assert collect_sorted_rows(daily.control_totals(warehouse)) == [
        ("bronze", 3, 2, None),
        ("dim_date", 1, 1, None),
        ("dim_location", 1, 1, None),
        ("dim_property", 1, 1, None),
        ("fact_listing", 2, 2, 600_000),
        ("silver", 2, 2, 600_000),
    ]


def test_failing_step_aborts_run_after_two_retries(spark, tmp_path, warehouse):
    with pytest.raises(StepFailed, match="load_bronze failed on attempt 3"):
        run_daily_pipeline(tmp_path / "no such folder", warehouse, MONDAY)
    log = RunLog(spark, warehouse.run_logs, MONDAY)
    assert history(log) == [("load_bronze", "failed")] * 3 + [("notice", "failed")]
    assert get_snapshot_numbers(warehouse) == [0, 0, 0]


def test_step_is_not_rerun_after_successful_retry(spark, tmp_path):
    divisors = [0, 0, 2]
    for _ in range(2):
        log = RunLog(spark, str(tmp_path), MONDAY)
        assert log.complete("halve", lambda: 8 // divisors.pop(0), 2, timedelta(0)) == 4
    assert history(log) == [
        ("halve", "failed"),
        ("halve", "failed"),
        ("halve", "succeeded"),
    ]


def test_rejects_timezone_naive_run_time(inbox, warehouse):
    with pytest.raises(ValueError, match="time zone"):
        run_daily_pipeline(inbox, warehouse, datetime(2026, 7, 6))


def test_rebuild_writes_requested_layers_to_configured_paths(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path), gold=str(tmp_path / "marts"))
    rebuild(
        make_bronze_df(spark, [{"city": "Graz"}, {"city": "Linz"}]), warehouse, 2026
    )
    new_bronze_df = make_bronze_df(spark, [{"city": "Faro"}])

    rebuild(new_bronze_df, warehouse, 2026, ["silver"])
    assert collect_sorted_rows(warehouse.silver.read(SILVER_TABLE).select("city")) == [
        ("Faro",)
    ]
    assert collect_sorted_rows(Star.published(warehouse.gold).listings("city")) == [
        ("Graz",),
        ("Linz",),
    ]
    mismatches_df = check_warehouse(warehouse)["reconciliation"].filter("NOT passed")
    assert collect_sorted_rows(
        mismatches_df.select("in_silver", "in_gold", "listings")
    ) == [(False, True, 1)]

    rebuild(new_bronze_df, warehouse, 2026, ["gold"])
    assert all(
        row.passed for row in check_warehouse(warehouse)["reconciliation"].collect()
    )
    assert collect_sorted_rows(warehouse.gold.read("dim_location")) == [
        (1, "Portugal", "Faro", "unknown")
    ]
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["marts", "silver"]
    with pytest.raises(ValueError, match="cannot rebuild"):
        rebuild(new_bronze_df, warehouse, 2026, ["bronze"])
