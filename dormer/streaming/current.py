"""Incrementally maintain each listing's latest raw version and the derived city aggregates.

There is no watermark and listings never expire, so the state grows with the number of listings. It
is therefore kept in a table rather than Spark's state store, where other jobs could not read it.
The table is bucketed by id, so a small batch reads only the buckets that contain its listings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer import schemas
from dormer.functions.parsing import parse_valid_price
from dormer.operators.lookup import lookup
from dormer.operators.sizing import estimated_bytes, get_shuffle_partitions
from dormer.operators.stacking import union_all
from dormer.silver.dedup import get_latest_versions
from dormer.sources.layer import Layer, Release, Snapshot
from dormer.sources.scratch import materialize
from dormer.streaming.sink import merge_stream

CURRENT_TABLE = "current_listings"
PENDING_TABLE = "pending_listings"
CITY_TOTALS_TABLE = "city_price_totals"

# To avoid a full table rewrite per batch, small batches are buffered in the pending table until
# they reach this fraction of the current table's size. The pending table is itself compacted
# whenever it reaches the folder limit.
_COMPACTION_RATIO = 0.2
_MAX_PENDING_FOLDERS = 64

# Prices are summed as decimals, so retracting one restores the total exactly. To avoid overflow,
# each is scaled to a unit based on its magnitude: euros below 1e9, billions below 1e18, etc.
_UNIT = "pow(1e9, magnitude)"


def track_listings(raw: DataFrame, layer: Layer, *, every: str | None = None) -> None:
    """Upsert a stream of raw rows into `current_listings`; late rows never replace newer ones."""
    merge_stream(raw, layer, "latest_listings", _merge_listings, every=every)


def track_city_prices(
    raw: DataFrame, layer: Layer, *, every: str | None = None
) -> None:
    """Like `track_listings`, but also update `city_prices` in the same release."""
    merge_stream(raw, layer, "city_prices", _merge_city_prices, every=every)


def current_listings(layer: Layer) -> DataFrame:
    """Return the latest raw row for each listing, including batches pending compaction."""
    snapshot = layer.snapshot()
    current_df = snapshot.read(CURRENT_TABLE, missing=schemas.RAW_LISTINGS)
    if PENDING_TABLE not in snapshot.tables:
        return current_df
    ids = materialize(snapshot.read(PENDING_TABLE).select("listing_id").distinct())
    return lookup(current_df, ids, ["listing_id"], "left_anti").unionByName(
        _get_latest_by_ids(snapshot, ids)
    )


def city_prices(layer: Layer) -> DataFrame:
    """Return the current `listings` count, `priced` count and `avg_price` for each city."""
    totals_df = layer.read(CITY_TOTALS_TABLE, missing=schemas.CITY_PRICE_TOTALS)
    return totals_df.groupBy("city").agg(
        F.expr("sum(listings) AS listings"),
        F.expr("sum(priced) AS priced"),
        F.expr(f"try_divide(sum(double(amount) * {_UNIT}), sum(priced)) AS avg_price"),
    )


def _merge_listings(release: Release, batch: DataFrame) -> None:
    if _should_compact(release, batch):
        _compact(release, batch)
    else:
        _append_pending(release, batch)


def _merge_city_prices(release: Release, batch: DataFrame) -> None:
    if _should_compact(release, batch):
        contributions_df = _signed_contributions(_compact(release, batch), 1)
    else:
        deltas_df = _compute_deltas(
            release.layer.snapshot(), _append_pending(release, batch)
        )
        contributions_df = release.read(CITY_TOTALS_TABLE).unionByName(deltas_df)

    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in ("listings", "priced", "amount")
    )
    totals_df = contributions_df.groupBy("city", "magnitude").agg(*sum_exprs)
    release.replace(CITY_TOTALS_TABLE, totals_df.filter("listings != 0"))


def _compute_deltas(snapshot: Snapshot, updates_df: DataFrame) -> DataFrame:
    """Return deltas that retract the updated listings' old contributions and add the new ones."""
    previous_df = materialize(
        _get_latest_by_ids(snapshot, updates_df.select("listing_id"))
    )
    latest_df = get_latest_versions(previous_df.unionByName(updates_df))
    return _signed_contributions(previous_df, -1).union(
        _signed_contributions(latest_df, 1)
    )


def _get_latest_by_ids(snapshot: Snapshot, ids: DataFrame) -> DataFrame:
    """Return the latest row for each given listing id across the current and pending tables."""
    tables = [snapshot.read_buckets(CURRENT_TABLE, ids)]
    if PENDING_TABLE in snapshot.tables:
        tables.append(snapshot.read(PENDING_TABLE))
    return get_latest_versions(
        lookup(union_all(tables), ids, ["listing_id"], "left_semi")
    )


def _should_compact(release: Release, batch: DataFrame) -> bool:
    if CURRENT_TABLE not in release.tables:
        return True
    current_size, *pending_sizes = map(
        estimated_bytes, [*_read_stored_tables(release), batch]
    )
    return sum(pending_sizes) >= _COMPACTION_RATIO * current_size


def _append_pending(release: Release, batch: DataFrame) -> DataFrame:
    """Append the batch's latest versions to the pending table and return the newly stored rows."""
    if len(release.folders(PENDING_TABLE)) >= _MAX_PENDING_FOLDERS:
        release.replace(PENDING_TABLE, get_latest_versions(release.read(PENDING_TABLE)))
    return release.append(PENDING_TABLE, get_latest_versions(batch))


def _compact(release: Release, batch: DataFrame) -> DataFrame:
    """Merge the batch and all pending rows into the current table and return the stored table."""
    versions_df = union_all([*_read_stored_tables(release), batch])
    release.drop(PENDING_TABLE)
    latest_df = get_latest_versions(versions_df)
    return release.replace_bucketed(
        CURRENT_TABLE, latest_df, "listing_id", get_shuffle_partitions(latest_df)
    )


def _signed_contributions(listings: DataFrame, sign: int) -> DataFrame:
    prices_df = listings.select(
        F.expr("trim(city) AS city"), parse_valid_price("price").alias("price")
    )
    return prices_df.selectExpr("*", "int(log10(price) / 9) AS magnitude").selectExpr(
        "city",
        "magnitude",
        f"{sign}L AS listings",
        f"IF(price IS NULL, 0, {sign}L) AS priced",
        f"CAST({sign} * price / {_UNIT} AS {schemas.AMOUNT.simpleString()}) AS amount",
    )


def _read_stored_tables(snapshot: Snapshot) -> list[DataFrame]:
    names = (CURRENT_TABLE, PENDING_TABLE)
    return [snapshot.read(name) for name in names if name in snapshot.tables]
