"""License detection signatures, loaded from `license_signatures.txt`."""

import re
from pathlib import Path
from typing import NamedTuple


class MatchKind(NamedTuple):
    """A type of license match, with its priority for resolving overlaps and its confidence."""

    name: str
    priority: int
    confidence: float


class Signature(NamedTuple):
    """A regular expression over normalized text, with a `keyword` that every match must contain.

    An unlabelled signature reports no license; it only suppresses overlapping matches.
    """

    label: str | None
    kind: MatchKind
    keyword: str
    pattern: str


MATCH_KINDS = {
    kind.name: kind
    for kind in (
        MatchKind("denial", 7, 0.0),
        MatchKind("tag", 6, 1.0),
        MatchKind("wording", 5, 0.95),
        MatchKind("link", 4, 0.9),
        MatchKind("name", 3, 0.8),
        MatchKind("phrase", 2, 0.6),
        MatchKind("hint", 1, 0.3),
    )
}

_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(version |ver |v |v)?",
    "GAP": "([^ ]+ ){0,6}?",
    "LATER": "or (at your option )?(any )?(later|newer|higher)( version)?",
}


def parse_signatures(text: str) -> list[Signature]:
    """Parse signatures in the format documented in `license_signatures.txt`, preserving order."""
    signatures, kind = [], MATCH_KINDS["name"]
    for line in filter(None, map(str.strip, text.splitlines())):
        if line.startswith("["):
            kind = MATCH_KINDS[line.strip("[]")]
        elif not line.startswith("#"):
            signatures.append(_parse_signature(line, kind))
    return signatures


def _parse_signature(line: str, kind: MatchKind) -> Signature:
    match = re.fullmatch(r"(\S+) +([^<>]*)<([^<>]+)>([^<>]*)", line)
    if not match or not _is_keyword_required(*match.group(2, 3, 4)):
        raise ValueError(
            f"a signature needs one keyword that all its matches contain: {line}"
        )
    label, prefix, keyword, suffix = match.groups()
    pattern = prefix + keyword + suffix
    for macro, expansion in _PATTERN_MACROS.items():
        pattern = pattern.replace(f"{{{macro}}}", expansion)
    # Pad the keyword at guaranteed word boundaries to make the prefilter more selective.
    if not prefix or prefix.endswith(" "):
        keyword = f" {keyword}"
    if re.match(r"$| (?![?*])", suffix):
        keyword = f"{keyword} "
    return Signature(None if label == "-" else label, kind, keyword, pattern)


def _is_keyword_required(prefix: str, keyword: str, suffix: str) -> bool:
    """Check that the keyword is a literal outside any group, alternation or quantifier."""
    top_level = f"{prefix}<>{suffix}"
    while (collapsed := re.sub(r"\([^()]*\)", "x", top_level)) != top_level:
        top_level = collapsed
    is_literal = not re.search(r"[][(){}|?*+.^$\\]", keyword)
    return (
        is_literal
        and "|" not in top_level
        and bool(re.search(r"<>(?![?*]|\{\d)", top_level))
    )


SIGNATURES = parse_signatures(
    Path(__file__).with_suffix(".txt").read_text(encoding="utf-8")
)
