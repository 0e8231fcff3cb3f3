"""Strict parsers for numbers, prices and dates. Malformed input returns null and never raises.

Spark's casts are too lenient for raw data: they accept '95000d', 'NaN' and tab-padded strings as
numbers. These parsers therefore validate the format before casting. Each takes the name of a
string column.
"""

import re
import sys
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from dormer import rules

# Possessive quantifiers prevent backtracking, so matching is linear in the input length.
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Reject year 0000, which Spark accepts although it is not a valid calendar year.
_DATE_PART_PATTERNS = {"YYYY": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "DD": "[0-9]{2}"}

_MAX_DOUBLE = sys.float_info.max


def parse_integer(text: str, sql_type: str) -> Column:
    """Parse an optionally signed integer as `sql_type`, returning null on overflow."""
    return F.expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {sql_type}), NULL)"
    )


def parse_decimal(text: str, at_least: float = -_MAX_DOUBLE) -> Column:
    """Parse a finite decimal with optional sign and exponent. Return null if below `at_least`."""
    cast_expr = f"try_cast({text} AS double)"
    in_range = f"{cast_expr} >= {at_least}D AND {cast_expr} <= {_MAX_DOUBLE}D"
    # Nest the range check inside the format check. In a single condition, Spark would cast first
    # and incur the cost of an exception for every malformed value.
    return F.expr(
        f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', IF({in_range}, {cast_expr}, NULL), NULL)"
    )


def stated_price(text: str, at_least: float = -_MAX_DOUBLE) -> Column:
    """Parse a price with an optional currency suffix."""
    return parse_decimal(f"replace({text}, '{rules.PRICE_SUFFIX}')", at_least)


def parse_valid_price(text: str) -> Column:
    """Parse a price, returning null if it is below the minimum plausible price."""
    return stated_price(text, at_least=rules.MIN_PRICE)


def listing_date(text: str) -> Column:
    """Parse a date that exactly matches one of the supported formats.

    The date parts are extracted by offset and cast, because a pattern-based parser would throw and
    catch an exception for every row in a different format.
    """
    when_clauses = []
    for offsets, formats in groupby(rules.DATE_FORMATS, _get_date_part_offsets):
        part_exprs = (
            f"substr({text}, {offset + 1}, {len(part)})"
            for part, offset in zip(_DATE_PART_PATTERNS, offsets)
        )
        when_clauses.append(
            f"WHEN {_matches_date_format(text, *formats)} THEN concat_ws('-', {', '.join(part_exprs)})"
        )
    return F.expr(f"try_cast(CASE {' '.join(when_clauses)} END AS date)")


def date_format(text: str) -> Column:
    """Return the supported date format that the text matches, even if the date is invalid."""
    when_clauses = (
        f"WHEN {_matches_date_format(text, name)} THEN '{name}'"
        for name in rules.DATE_FORMATS
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def _get_date_part_offsets(name: str) -> list[int]:
    return [name.index(part) for part in _DATE_PART_PATTERNS]


def _matches_date_format(text: str, *formats: str) -> str:
    alternatives = "|".join(map(re.escape, formats))
    pattern = re.sub(
        "|".join(_DATE_PART_PATTERNS),
        lambda match: _DATE_PART_PATTERNS[match[0]],
        alternatives,
    )
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"
