"""Numeric binning and UTC date conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_DAY = 86_400_000_000


def floor_to_bin(value: str, width: int) -> Column:
    """Round `value` down to a multiple of `width`, returning null on bigint overflow."""
    if width <= 0:
        raise ValueError(f"a bin must have a positive width, not {width}")
    return F.expr(f"try_multiply(floor({value} / {width:d}), {width:d})")


def to_utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"{micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})"
    return F.expr(
        f"date_from_unix_date(int(({midnight_micros}) DIV {_MICROSECONDS_PER_DAY}))"
    )
