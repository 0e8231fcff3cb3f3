"""Ingestion of delivered files into the append-only bronze layer.

`delivered_listings` stores each line as text, with its source file. `raw_listings` stores the same
rows with typed numeric columns, so a silver rebuild does not reparse the full history.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import schemas
from dormer.bronze.numbers import cast_numeric_fields
from dormer.sources.deliveries import Landing
from dormer.sources.files import qualify_path, listing_in_bulk
from dormer.sources.layer import Layer, Release
from dormer.streaming.sink import merge_stream

DELIVERED_TABLE = "delivered_listings"
RAW_TABLE = "raw_listings"

# Delivered rows that have not been parsed yet. Shares its data files with the delivered table.
_UNTYPED_TABLE = "untyped_listings"

_log = logging.getLogger(__name__)


def load_folder(landing: Landing, bronze: Layer, load_time: datetime) -> DataFrame:
    """Append every file in the folder, even if already loaded, and return the delivered table.

    Intended for one-off loads and backfills; use `load_new_files` for incremental ingestion.
    Raises ValueError without loading anything if the folder has hidden files that Spark would skip.
    """
    if hidden_files := landing.hidden_files(bronze.spark):
        raise ValueError(
            f"rename or remove what begins with _ or a dot: {hidden_files}"
        )
    with listing_in_bulk(bronze.spark):
        lines = landing.parse(landing.read(bronze.spark))
    with bronze.release() as release:
        _append_load(release, lines, load_time)
    return release.read(DELIVERED_TABLE)


def load_new_files(
    landing: Landing,
    bronze: Layer,
    load_time: datetime | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> list[str]:
    """Append each file exactly once, across interruptions, failures and reruns.

    The load timestamp is `load_time`, defaulting to the time each file was received.
    Warns about and returns the hidden files, which cannot be loaded until they are renamed.
    """

    def check_hidden_files() -> list[str]:
        if hidden_files := landing.hidden_files(bronze.spark):
            _log.warning(
                "not loaded, because their names begin with _ or a dot: %s",
                hidden_files,
            )
        return hidden_files

    def append_batch(release: Release, batch: DataFrame) -> None:
        _append_load(release, landing.parse(batch), load_time)
        if every:
            check_hidden_files()

    with listing_in_bulk(bronze.spark):
        lines = landing.stream(bronze.spark, files_per_batch)
        merge_stream(lines, bronze, "deliveries", append_batch, every=every)
    return check_hidden_files()


def parse_new_loads(bronze: Layer) -> None:
    """Parse pending loads and append them to `raw_listings`. Malformed lines become rows of nulls."""
    with bronze.release() as release:
        if _UNTYPED_TABLE in release.tables:
            typed = cast_numeric_fields(release.read(_UNTYPED_TABLE))
            release.append(RAW_TABLE, typed.selectExpr(*schemas.RAW_LISTINGS.names))
            release.drop(_UNTYPED_TABLE)


def register_history(bronze: Layer, path: str) -> None:
    """Register existing Parquet files of typed raw rows in bronze without copying them."""
    stored_cols = bronze.spark.read.parquet(path).columns
    if missing_cols := [
        name for name in schemas.RAW_LISTINGS.names if name not in stored_cols
    ]:
        raise ValueError(
            f"{path} holds no raw listings: it lacks the columns {missing_cols}"
        )
    with bronze.release() as release:
        release.adopt(RAW_TABLE, qualify_path(bronze.spark, path), schemas.RAW_LISTINGS)


def raw_listings(bronze: Layer) -> DataFrame:
    """Read the typed bronze table, which is empty before the first load."""
    return bronze.read(RAW_TABLE, missing=schemas.RAW_LISTINGS)


def list_loaded_files(bronze: Layer) -> DataFrame:
    """Return the load time, row count and malformed row count of each file that produced rows."""
    lines = bronze.read(DELIVERED_TABLE, missing=schemas.DELIVERED_LISTINGS)
    return lines.groupBy("file_name").agg(
        F.expr("min(load_timestamp) AS load_timestamp"),
        F.expr("count(*) AS row_count"),
        F.expr("count(corrupt_line) AS malformed_rows"),
    )


def _append_load(
    release: Release, lines: DataFrame, load_time: datetime | None
) -> None:
    load_timestamp = F.col("received_at") if load_time is None else F.lit(load_time)
    timestamped = lines.withColumn("load_timestamp", load_timestamp).drop("received_at")
    folder = release.layer.write_folder(DELIVERED_TABLE, timestamped)
    for table in (DELIVERED_TABLE, _UNTYPED_TABLE):
        release.adopt(table, folder, schemas.DELIVERED_LISTINGS)
