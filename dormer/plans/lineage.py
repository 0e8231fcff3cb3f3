"""Track the outcome of each delivered line and detect duplicate files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import schemas
from dormer.bronze.numbers import cast_numeric_fields
from dormer.functions.fingerprints import fingerprint
from dormer.operators.lookup import lookup
from dormer.operators.ordering import number_rows
from dormer.operators.stacking import union_all
from dormer.silver.dedup import get_latest_versions
from dormer.sources.deliveries import split_lines
from dormer.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")
_LINE_OUTCOMES = ("blank_lines", "malformed_lines", "missing_id", "kept")


def trace_deliveries(
    lines_df: DataFrame, history_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Count line outcomes per file for a load at `load_time` on top of the raw `history_df`.

    Each non-header line is blank, malformed, missing an ID, `kept` for silver or `superseded`.
    Ties between identical lines go to the first file by name. `new_listings` counts kept lines
    whose ID is not in the history. `copy_of` names the first file with the same lines.
    """
    df = cast_numeric_fields(split_lines(lines_df)).withColumn(
        "load_timestamp", F.lit(load_time)
    )
    lineage_exprs = "file_name", "corrupt_line IS NOT NULL AS malformed_lines"
    incoming_df = materialize(
        df.selectExpr(*schemas.RAW_LISTINGS.names, *lineage_exprs)
    )

    missing_id_expr = "listing_id IS NULL AND NOT malformed_lines AS missing_id"
    blank_expr = "line_no != 1 AND trim(line) = '' AS blank_lines"
    flag_dfs = [
        lines_df.selectExpr("file_name", "line_no != 1 AS lines", blank_expr),
        incoming_df.selectExpr("file_name", "malformed_lines", missing_id_expr),
        _kept(incoming_df, history_df, load_time),
    ]
    aggs = (
        F.count_if(name).alias(name)
        for name in ("lines", *_LINE_OUTCOMES, "new_listings")
    )
    counts_df = union_all(flag_dfs).groupBy("file_name").agg(*aggs)
    superseded_expr = f"lines - {' - '.join(_LINE_OUTCOMES)} AS superseded"
    return counts_df.join(
        _find_duplicate_files(lines_df), "file_name", "left"
    ).selectExpr(
        "file_name",
        "lines",
        *_LINE_OUTCOMES,
        superseded_expr,
        "new_listings",
        "copy_of",
    )


def _kept(
    incoming_df: DataFrame, history_df: DataFrame, load_time: datetime
) -> DataFrame:
    """Flag the incoming lines retained by deduplication. Earlier loads cannot supersede them."""
    recent_df = history_df.filter(F.col("load_timestamp") >= F.lit(load_time))
    latest_df = get_latest_versions(union_all([incoming_df, recent_df]), "file_name")
    existing_ids = history_df.selectExpr("listing_id", "true AS known").distinct()
    retained_df = latest_df.filter("file_name IS NOT NULL").join(
        existing_ids, "listing_id", "left"
    )
    return retained_df.selectExpr(
        "file_name", "true AS kept", "known IS NULL AS new_listings"
    )


def _find_duplicate_files(df: DataFrame) -> DataFrame:
    """Find duplicate files using a 128-bit content digest that is independent of task order."""
    hashed_df = df.filter("line_no != 1").select(
        "file_name", "line_no", *fingerprint(["line"])
    )
    numbered_df = number_rows(hashed_df, ["file_name", "line_no"], "number")
    offsets_df = materialize(
        numbered_df.groupBy("file_name").agg(F.expr("min(number) AS start"))
    )
    joined_df = lookup(numbered_df, offsets_df, ["file_name"])
    hashes = joined_df.select(
        "file_name", *fingerprint(["number - start", *_FINGERPRINT_COLUMNS])
    )
    digests = materialize(
        hashes.groupBy("file_name").agg(
            *(F.bit_xor(c).alias(c) for c in _FINGERPRINT_COLUMNS)
        )
    )
    originals = materialize(
        digests.groupBy(*_FINGERPRINT_COLUMNS).agg(F.expr("min(file_name) AS copy_of"))
    )
    return (
        lookup(digests, originals, _FINGERPRINT_COLUMNS)
        .filter("copy_of != file_name")
        .drop(*_FINGERPRINT_COLUMNS)
    )
