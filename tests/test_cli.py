"""End-to-end CLI tests, from file ingestion to dashboard metrics."""

import pytest

from dormer.catalog import QUERIES
from dormer.cli import main
from dormer.sources.exports import export_path
from tests.support import collect_sorted_rows, make_valid_csv_line, write_delivery


@pytest.fixture
def dormer(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_pipeline_commands_from_ingestion_to_filtered_dashboard(
    spark, dormer, tmp_path
):
    inbox, warehouse, output_dir = (
        tmp_path / name for name in ("inbox", "warehouse", "saved")
    )
    write_delivery(
        inbox / "a.csv",
        [
            make_valid_csv_line(1),
            make_valid_csv_line(2, city="Faro", price="90000 EUR"),
        ],
    )
    assert dormer("load", warehouse, inbox) == 0
    assert dormer("build", warehouse, "--select", "silver", "--year", 2030) == 0
    assert dormer("build", warehouse, "--select", "gold") == 0
    assert dormer("test", warehouse) == 0

    filters = ["--property-type", "house", "--max-price", 100_000]
    assert (
        dormer("dashboard", warehouse, "mean_by_city", *filters, "--save", output_dir)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir))) == [
        ("Faro", 1, 90_000)
    ]
    assert dormer("views", warehouse, "--prefix", "shop_") == 0
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT property_age FROM shop_gold.fact_listing")
    ) == [(30,)]


def test_daily_run_on_dirty_history_exits_with_code_one(
    dormer, tmp_path, data_root, capsys
):
    inbox = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    write_delivery(inbox / "a.csv", [make_valid_csv_line(1)])
    assert (
        dormer(
            "adopt", warehouse, export_path(str(data_root / "sf0.001"), "raw_listings")
        )
        == 0
    )
    assert (
        dormer("daily", warehouse, inbox, "--run-time", "2026-07-01", "--retries", 0)
        == 1
    )
    assert "fact_listing" in capsys.readouterr().out
    assert dormer("test", warehouse) == 1

    capsys.readouterr()
    assert dormer("stale", warehouse, "--keep", 1) == 0
    (stale_path,) = capsys.readouterr().out.splitlines()
    assert "/silver/test_results/" in stale_path


def test_query_applies_options_and_rejects_unknown_ones(
    spark, dormer, tmp_path, data_dir
):
    dormer(
        "query", "top_cities_by_price_m2", data_dir, "top=1", "--save", tmp_path / "top"
    )
    assert {
        row.position for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1}
    with pytest.raises(SystemExit, match="no option bottom"):
        dormer("query", "top_cities_by_price_m2", data_dir, "bottom=1")


def test_list_command_prints_every_query(dormer, capsys):
    dormer("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
