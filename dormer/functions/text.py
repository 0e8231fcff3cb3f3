"""Text standardisation. Trimming removes spaces only; tabs and no-break spaces are preserved."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from dormer.functions.constants import map_lookup

# Maps lowercase Latin letters with accents or strokes to their base letter, by Unicode name.
_ACCENT_FOLDING_MAP = {
    letter: named[1].lower()
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (named := re.match(r"LATIN SMALL LETTER (\w) WITH ", unicodedata.name(letter)))
}

# Maps Windows-1252 characters to the Latin-1 control codes with the same byte value.
_CP1252_TO_LATIN_1 = {
    letter: chr(byte)
    for byte in range(0x80, 0xA0)
    if (letter := bytes([byte]).decode("cp1252", errors="ignore"))
}

# Matches UTF-8 incorrectly decoded as Latin-1: ASCII mixed with lead/continuation byte pairs.
_MOJIBAKE_PATTERN = r"\A[\x00-\x7F]*+(?:[\xC2-\xDF][\x80-\xBF][\x00-\x7F]*+)++\z"


def lowered(text: Column | str) -> Column:
    """Trim the text and convert it to lowercase."""
    return F.lower(F.trim(text))


def trim_upper(text: Column | str) -> Column:
    """Trim the text and convert it to uppercase."""
    return F.upper(F.trim(text))


def nullify_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression returning the first matching value, or null if none match."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def recode(text: Column | str, aliases: Mapping[str, Iterable[str]]) -> Column:
    """Map the text to its canonical key in `aliases`, or null if it is not a listed variant."""
    lookup = {
        variant: canonical
        for canonical, variants in aliases.items()
        for variant in variants
    }
    return map_lookup(text, lookup, "string")


def clean_text(text: Column) -> Column:
    """Repair UTF-8 incorrectly decoded as Latin-1 or Windows-1252, and normalise whitespace."""
    latin1_text = F.translate(
        text, "".join(_CP1252_TO_LATIN_1), "".join(_CP1252_TO_LATIN_1.values())
    )
    utf8_text = F.decode(F.encode(latin1_text, "ISO-8859-1"), "UTF-8")
    repaired = F.when(latin1_text.rlike(_MOJIBAKE_PATTERN), utf8_text).otherwise(text)
    return F.trim(F.regexp_replace(repaired, r"[\s\p{Z}\p{Cf}]+", " "))


def build_match_key(name: Column | str) -> Column:
    """Build a key for matching names regardless of case, accents or punctuation."""
    without_combining_marks = F.regexp_replace(
        F.lower(name), r"\p{InCombiningDiacriticalMarks}+", ""
    )
    unaccented = F.translate(
        without_combining_marks,
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.trim(
        F.regexp_replace(
            F.replace(unaccented, F.lit("ß"), F.lit("ss")), r"[ \p{P}]+", " "
        )
    )
