"""Size checks for broadcast joins and small-input fast paths.

All checks compare against the session's spark.sql.autoBroadcastJoinThreshold, so one standard
setting defines what counts as small, and -1 disables every fast path.
"""

from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.operators.concurrency import run_in_parallel
from dormer.sources.scratch import materialize

# Spark's row layout: one word for the null bitmap, one per column, then variable-length data.
_WORD_BYTES = 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")

_payload_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate: file size if materialized, otherwise a rough overestimate."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_bytes(table: DataFrame) -> Column:
    """Return an expression for each row's in-memory size in bytes."""
    variable_width_cols = (
        name for name, dtype in table.dtypes if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    )
    lengths = [
        f"coalesce(octet_length(string(`{name}`)), 0L)" for name in variable_width_cols
    ]
    return F.expr(" + ".join([f"{_WORD_BYTES * (len(table.columns) + 1)}L", *lengths]))


def payload_bytes(table: DataFrame) -> int:
    """Scan the table to measure its in-memory size, which can far exceed its size on disk."""
    if table not in _payload_size_cache:
        df = table.coalesce(1) if seems_small(table) else table
        _payload_size_cache[table] = (
            df.agg(F.sum(row_bytes(table))).collect()[0][0] or 0
        )
    return _payload_size_cache[table]


def seems_small(table: DataFrame) -> bool:
    """Return whether the estimated size is small. Sufficient for work that can spill to disk."""
    return estimated_bytes(table) <= get_broadcast_threshold(table)


def is_small(table: DataFrame) -> bool:
    """Return whether the table can be broadcast, scanning it only to confirm a small estimate."""
    return seems_small(table) and payload_bytes(table) <= get_broadcast_threshold(table)


def measure_in_parallel(tables: Iterable[DataFrame]) -> None:
    """Concurrently measure and cache the sizes that `is_small` would compute sequentially."""
    if len(candidates := list(filter(seems_small, tables))) > 1:
        run_in_parallel(candidates[0].sparkSession, payload_bytes, candidates)


def is_small_per_task(table: DataFrame) -> bool:
    """Return whether each shuffle partition would be small, assuming an even distribution."""
    limit = get_broadcast_threshold(table) * get_shuffle_partitions(table)
    return estimated_bytes(table) <= limit and payload_bytes(table) <= limit


def has_small_inputs(table: DataFrame) -> bool:
    """Return whether the combined size of the query plan's source tables is small."""
    inputs = table._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )
    return sum(sizes) <= get_broadcast_threshold(table)


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize the table to get a reliable size, unless its estimate is already small."""
    return table if seems_small(table) else materialize(table)


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(table: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
