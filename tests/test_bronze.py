"""Tests for bronze ingestion from CSV files on disk. Malformed lines are synthetic."""

import csv
import io
import os
import random

import pytest
from pyspark import TaskContext

from dormer import schemas
from dormer.bronze import load
from dormer.bronze.numbers import parse_listings
from dormer.sources.deliveries import Landing, split_lines
from dormer.sources.exports import export_path, read_bronze, read_export
from dormer.sources.layer import Layer
from dormer.statements import load_sql_statements
from tests.support import (
    HEADER,
    assert_same_table,
    make_csv_line,
    collect_sorted_rows,
    run_sql,
    settings,
    table,
    utc,
    write_delivery,
)

NOON = utc(2026, 7, 1, 12)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def bronze(spark, tmp_path):
    return Layer(spark, str(tmp_path / "bronze"))


def test_loaded_sample_files_match_sql_reference(inbox, bronze, data_dir):
    files_sql = "SELECT file_name, list(line ORDER BY line_no) FROM listing_files GROUP BY file_name"
    for name, (header, *lines) in collect_sorted_rows(run_sql(files_sql, data_dir)):
        write_delivery(inbox / name, lines, header)
    loaded = load.load_folder(Landing(str(inbox)), bronze, NOON)
    expected = run_sql(load_sql_statements()["delivered_lines"], data_dir)
    assert_same_table(loaded.drop("load_timestamp"), expected)
    assert collect_sorted_rows(loaded.select("load_timestamp").distinct()) == [(NOON,)]

    from_lines = split_lines(read_export(bronze.spark, data_dir, "listing_files"))
    assert_same_table(from_lines.drop("received_at"), expected)


def test_fields_are_unquoted_but_otherwise_unchanged(inbox, bronze):
    cities = {'"a, ""b"""': 'a, "b"', "  Liège ": "  Liège ", '""': None, "\\": "\\"}
    lines = [make_csv_line(listing_id=i, city=city) for i, city in enumerate(cities)]
    write_delivery(
        inbox / "june 1+2%.csv", ["", *lines, "   "], header=f"\ufeff{HEADER}"
    )
    loaded = load.load_folder(Landing(str(inbox)), bronze, NOON)
    assert collect_sorted_rows(loaded.select("listing_id", "city", "file_name")) == [
        (str(i), city, "june 1+2%.csv") for i, city in enumerate(cities.values())
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_fields_round_trip_through_files_and_lines(
    spark, inbox, bronze, quoting
):
    rng = random.Random(5)
    alphabet = "a ,\"\\\t#'é\ufeff"
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(16)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    expected = table(
        spark, schemas.DELIVERED_LINE, ([f or None for f in r] for r in records)
    )

    write_delivery(inbox / "a.csv", lines)
    from_file = load.load_folder(Landing(str(inbox)), bronze, NOON)
    line_rows = (
        ("a.csv", line_no, line, NOON) for line_no, line in enumerate(lines, 2)
    )
    from_lines = split_lines(table(spark, schemas.LISTING_FILES, line_rows))
    assert_same_table(from_file.select(expected.columns), expected)
    assert_same_table(from_lines.select(expected.columns), expected)


def test_malformed_lines_are_preserved_without_affecting_next_line(inbox, bronze):
    malformed = [
        "1,cut off",
        make_csv_line(listing_id=2) + ",extra",
        '3,"never closed',
        "," * 30_000,
    ]
    write_delivery(inbox / "a.csv", [*malformed, make_csv_line(listing_id=4), HEADER])
    loaded = load.load_folder(Landing(str(inbox)), bronze, NOON)
    assert collect_sorted_rows(loaded.select("listing_id", "corrupt_line")) == [
        ("4", None),
        ("listing_id", None),
        *((None, line) for line in sorted(malformed)),
    ]


@pytest.mark.parametrize("loader", [load.load_folder, load.load_new_files])
def test_skips_only_headers_and_space_only_lines(spark, inbox, bronze, loader):
    malformed = ["\t", " \t ", "\x1a", "," * 270_000, '"' + "," * 270_000]
    long_line = make_csv_line(listing_id=0, city=f'"{"," * 270_000}"')
    write_delivery(inbox / "broken.csv", [*malformed, " ", long_line])
    write_delivery(inbox / "blank header.csv", [make_csv_line(listing_id=1)], header="")
    write_delivery(
        inbox / "long.csv", [make_csv_line(listing_id=n) for n in range(2, 20_000)]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        loader(Landing(str(inbox)), bronze, NOON)
    loaded = bronze.read(load.DELIVERED_TABLE).selectExpr(
        "int(listing_id)", "corrupt_line"
    )
    valid_rows = [(listing_id, None) for listing_id in range(20_000)]
    assert collect_sorted_rows(loaded) == valid_rows + [
        (None, line) for line in sorted(malformed)
    ]


def test_detects_headers_when_parallelism_drops_during_load(spark, inbox):
    for start in range(0, 20, 5):
        lines = [make_csv_line(listing_id=i) for i in range(start, start + 5)]
        write_delivery(inbox / f"{start}.csv", lines)
    landing = Landing(str(inbox))
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with settings(spark, {parallelism_key: "4"}):
        parsed = landing.parse(landing.read(spark))
    with settings(
        spark,
        {parallelism_key: "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "4"},
    ):
        assert collect_sorted_rows(parsed.select("listing_id")) == sorted(
            (str(n),) for n in range(20)
        )


def test_invalid_utf8_does_not_fail_load(inbox, bronze):
    (inbox / "a.csv").write_bytes(
        f"{HEADER}\n{make_csv_line(city='Liège')}\n".encode("latin-1")
    )
    loaded = load.load_folder(Landing(str(inbox)), bronze, NOON)
    assert collect_sorted_rows(loaded.select("city")) == [("Li\ufffdge",)]


def test_files_that_spark_would_skip_are_reported(inbox, bronze):
    for name in ("may.csv", "_june.csv", "late/.july.csv", "_SUCCESS"):
        write_delivery(inbox / name, [make_csv_line(listing_id=1)])
    with pytest.raises(ValueError, match="_june.csv"):
        load.load_folder(Landing(str(inbox)), bronze, NOON)
    skipped = load.load_new_files(Landing(str(inbox)), bronze, NOON)
    assert [os.path.basename(path) for path in skipped] == ["_june.csv", ".july.csv"]
    assert collect_sorted_rows(load.list_loaded_files(bronze)) == [
        ("may.csv", NOON, 1, 0)
    ]


def test_files_are_loaded_exactly_once_including_late_arrivals(inbox, bronze):
    landing = Landing(str(inbox))
    load.load_new_files(landing, bronze)
    assert collect_sorted_rows(load.list_loaded_files(bronze)) == []

    mtimes = {
        "a.csv": utc(2026, 6, 1),
        "b.csv": utc(2026, 6, 2),
        "late.csv": utc(2019, 1, 1),
    }
    for batch in (["a.csv", "b.csv"], [], ["late.csv"]):
        for name in batch:
            write_delivery(
                inbox / name,
                [make_csv_line(listing_id=1), make_csv_line(listing_id=1), "cut"],
            )
            os.utime(inbox / name, (0, mtimes[name].timestamp()))
        load.load_new_files(landing, bronze, files_per_batch=1)
    assert collect_sorted_rows(load.list_loaded_files(bronze)) == [
        (name, mtime, 3, 1) for name, mtime in mtimes.items()
    ]


def test_part_files_use_delivery_name_from_manifest(spark, inbox, bronze):
    for part_file in ("0.csv", "1.csv"):
        write_delivery(inbox / "upload 7" / part_file, [make_csv_line(listing_id=1)])
    schema = "subfolder string, file_name string, received_at timestamp"
    manifest = table(spark, schema, [("upload 7", "june.csv", NOON)])
    load.load_new_files(Landing(str(inbox), manifest), bronze)
    assert collect_sorted_rows(load.list_loaded_files(bronze)) == [
        ("june.csv", NOON, 2, 0)
    ]


def test_parse_new_loads_is_idempotent(inbox, bronze):
    for day in (1, 2):
        write_delivery(
            inbox / f"{day}.csv", [make_csv_line(listing_id=day, floor=" 3"), "cut"]
        )
        load.load_new_files(Landing(str(inbox)), bronze, utc(2026, 7, day))
        load.parse_new_loads(bronze)
        load.parse_new_loads(bronze)
    assert collect_sorted_rows(
        load.raw_listings(bronze).select("listing_id", "floor", "load_timestamp")
    ) == [
        (1, 3, utc(2026, 7, 1)),
        (2, 3, utc(2026, 7, 2)),
        (None, None, utc(2026, 7, 1)),
        (None, None, utc(2026, 7, 2)),
    ]


def test_register_history_validates_schema_and_is_idempotent(bronze, data_dir):
    with pytest.raises(ValueError, match="load_timestamp"):
        load.register_history(bronze, export_path(data_dir, "silver_archive"))
    for path_variant in (data_dir, f"{data_dir}/."):
        load.register_history(bronze, export_path(path_variant, "raw_listings"))
    assert (
        load.raw_listings(bronze).count() == read_bronze(bronze.spark, data_dir).count()
    )


def test_counts_unparseable_numbers_but_not_blanks(spark):
    fields = {
        "listing_id": " 7 ",
        "surface_m2": "85 m2",
        "num_rooms": "1.5",
        "floor": "2.0",
    }
    line = make_csv_line(**fields, year_built=" ")
    lines = table(
        spark, schemas.LISTING_FILES, [("a", 1, HEADER, NOON), ("a", 2, line, NOON)]
    )
    parsed = parse_listings(split_lines(lines)).select(
        *fields, "year_built", "bad_numbers"
    )
    assert collect_sorted_rows(parsed) == [(7, None, 1.5, None, None, 2)]


@pytest.mark.parametrize("loader", [load.load_folder, load.load_new_files])
def test_file_listing_does_not_launch_one_task_per_file(spark, inbox, bronze, loader):
    num_files = 4 * spark.sparkContext.defaultParallelism + 40
    for i in range(num_files):
        write_delivery(inbox / f"upload{i}" / "june.csv", [make_csv_line(listing_id=i)])
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)

    def get_next_task_id():
        rdd = spark.sparkContext.parallelize([0], 1)
        return rdd.map(lambda _: TaskContext.get().taskAttemptId()).collect()[0]

    first_task_id = get_next_task_id()
    loader(Landing(str(inbox)), bronze, NOON)
    assert get_next_task_id() - first_task_id < num_files
    assert bronze.read(load.DELIVERED_TABLE).count() == num_files
    assert spark.conf.get(conf_key) == original_value
