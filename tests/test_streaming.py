"""Tests that streaming matches batch results regardless of arrival order, batch size or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dormer import schemas
from dormer.catalog import QUERIES
from dormer.sources.exports import export_path, stream_bronze
from dormer.sources.files import JsonFolder
from dormer.sources.layer import Layer
from dormer.sources.scratch import materialize
from dormer.statements import load_sql_statements
from dormer.streaming import current, monitors
from tests.support import (
    make_arrow_table,
    assert_same_table,
    get_executed_plan,
    make_raw_rows,
    collect_sorted_rows,
    run_sql,
    make_silver_df,
    utc,
)

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "output"))


@pytest.fixture
def arrive(tmp_path):
    """Return a function that adds a Parquet file of raw rows to the export in `tmp_path`."""
    source_dir = tmp_path / "raw_listings.parquet"
    source_dir.mkdir()

    def write_source_file(rows):
        staging_path = tmp_path / "draft"
        pq.write_table(
            make_arrow_table(schemas.RAW_LISTINGS, make_raw_rows(rows)), staging_path
        )
        staging_path.rename(source_dir / f"{len(list(source_dir.iterdir()))}.parquet")

    return write_source_file


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_stream_matches_batch_result(
    spark, data_dir, tmp_path, arrive, layer, name
):
    silver = pq.read_table(export_path(data_dir, "silver_archive"))
    pq.write_table(silver, export_path(str(tmp_path), "silver_archive"))
    rows = pq.read_table(export_path(data_dir, "raw_listings")).to_pylist()
    random.Random(0).shuffle(rows)

    for batch in (rows[:5000], rows[5000:-400], rows[-400:-200], rows[-200:]):
        arrive(batch)
        result = QUERIES[name](spark, str(tmp_path), output=layer.root)
    assert_same_table(result, run_sql(load_sql_statements()[name], data_dir))


def test_small_batches_update_listings_without_table_rewrite(
    spark, tmp_path, arrive, layer, monkeypatch
):
    monkeypatch.setattr(current, "_MAX_PENDING_FOLDERS", 2)

    def process_batch(*rows):
        arrive(rows)
        current.track_city_prices(stream_bronze(spark, str(tmp_path)), layer)
        return [
            row for row in collect_sorted_rows(current.city_prices(layer)) if row[0]
        ]

    filler_rows = [
        {"neighborhood": str(random.Random(n).random())} for n in range(20_000)
    ]
    process_batch(
        {"city": "Graz", "price": "1e300"},
        {"city": "Graz", "price": "1000.1"},
        *filler_rows,
    )
    initial_folders = layer.snapshot().folders(current.CURRENT_TABLE)

    updated_row = {"city": " Linz", "load_timestamp": utc(2025, 6, 1)}
    assert process_batch(updated_row) == [("Graz", 1, 1, 1000.1), ("Linz", 1, 0, None)]
    late_row = {"city": "Faro", "load_timestamp": utc(2025, 3, 1)}
    assert process_batch(late_row, updated_row | {"price": "2000"}) == [
        ("Linz", 2, 1, 2000)
    ]
    assert process_batch(late_row) == [("Linz", 2, 1, 2000)]
    assert layer.snapshot().folders(current.CURRENT_TABLE) == initial_folders
    assert len(layer.snapshot().folders(current.PENDING_TABLE)) == 2
    assert current.current_listings(layer).count() == 20_002


def test_small_batch_prunes_buckets_and_shuffles_only_affected_listings(
    spark, tmp_path, arrive, layer, monkeypatch
):
    arrive({"neighborhood": str(random.Random(n).random())} for n in range(20_000))
    current.track_city_prices(stream_bronze(spark, str(tmp_path)), layer)
    scanned_files = []

    def materialize_spy(df):
        scanned_files.extend(
            file for file in df.inputFiles() if current.CURRENT_TABLE in file
        )
        return materialize(df)

    monkeypatch.setattr(current, "materialize", materialize_spy)
    arrive([{"city": "Graz", "load_timestamp": utc(2025, 6, 1)}])
    current.track_city_prices(stream_bronze(spark, str(tmp_path)), layer)
    assert (
        len(scanned_files),
        len(layer.read(current.CURRENT_TABLE).inputFiles()),
    ) == (1, 8)

    plan = get_executed_plan(current.current_listings(layer))
    _, below_exchange = plan.split("Exchange hashpartitioning")
    assert "LeftSemi" in below_exchange and "LeftAnti" not in below_exchange


def test_stream_retaining_one_release_leaves_no_stale_folders(
    spark, tmp_path, arrive, layer
):
    layer_with_retention = Layer(spark, layer.root, keep_releases=1)
    for month, city in enumerate(["Graz", "Linz", "Faro"], 1):
        arrive([{"city": city, "price": "2000", "load_timestamp": utc(2025, month, 1)}])
        current.track_city_prices(
            stream_bronze(spark, str(tmp_path)), layer_with_retention
        )
        assert collect_sorted_rows(current.city_prices(layer)) == [(city, 1, 1, 2000)]
    assert layer.stale_folders(keep=1) == []


def test_replayed_batch_is_applied_exactly_once(
    spark, tmp_path, arrive, layer, monkeypatch
):
    original_create = JsonFolder.create

    def create_then_fail(*args):
        original_create(*args)
        raise ConnectionError("made-up failure before Spark has recorded the batch")

    arrive([{}, {"listing_id": None}])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JsonFolder, "create", create_then_fail)
        monitors.track_defects(stream_bronze(spark, str(tmp_path)), layer)
    arrive([{"price": "5000"}])
    monitors.track_defects(stream_bronze(spark, str(tmp_path)), layer)
    assert collect_sorted_rows(layer.read(monitors.DEFECTS_TABLE).drop("load_day")) == [
        (3, 1, 3, 2, 3)
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path, arrive, layer):
    bronze_stream = stream_bronze(spark, str(tmp_path))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            current.track_listings, bronze_stream, layer, every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for i in (1, 2):
                arrive([{"listing_id": i}])
                query.processAllAvailable()
                assert current.current_listings(layer).count() == i
        finally:
            query.stop()
        future.result()


def test_price_alerts_require_baseline_and_threshold_breach(
    spark, tmp_path, arrive, layer
):
    history_rows = [
        {"city": city, "price_per_m2": 1000} for city in ["Graz"] * 20 + ["Linz"] * 19
    ]
    incoming_prices = [
        *(("Graz ", price) for price in (400_001, 400_000, 25_000, 24_999)),
        ("Linz", 9e6),
    ]
    arrive(
        {"city": city, "price": str(price), "surface_m2": 100}
        for city, price in incoming_prices
    )
    baselines_df = monitors.compute_price_baselines(make_silver_df(spark, history_rows))
    monitors.emit_price_alerts(stream_bronze(spark, str(tmp_path)), baselines_df, layer)
    alerts_df = layer.read(monitors.ALERTS_TABLE)
    assert collect_sorted_rows(alerts_df.select("listing_id", "direction")) == [
        (1, "high"),
        (4, "low"),
    ]
