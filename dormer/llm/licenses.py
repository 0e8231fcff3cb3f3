"""Detect license statements in text using an ordered list of signatures.

Text is normalized to lowercase words separated by single spaces, so line breaks, comment markers
and punctuation are ignored. A single Aho-Corasick pass finds keywords, and only the signatures for
those keywords are evaluated. When detections overlap, the stronger one takes precedence: the
"General Public License" inside "GNU Lesser General Public License" is not reported as the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.llm.license_signatures import SIGNATURES, Signature
from dormer.llm.tasks import apply_arrow_udf, sanitize_text_column, expand_struct
from dormer.llm.words import WORD_BYTES

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte in WORD_BYTES else ord(" ") for byte in bytes(range(256)).lower()
)

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "confidence": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES, *, text: str = "text"
) -> DataFrame:
    """Add `n_words`, all `detections`, the unsuppressed `licenses` and their highest `confidence`.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each detection has a label,
    kind, confidence, first_word, n_words, start and end (zero-based code points, end exclusive) and
    a `suppressed` flag. It is suppressed if it overlaps an unsuppressed detection of higher priority
    or is contained in one of equal priority. Ties on identical spans go to the earlier signature.

    Texts are scanned in full. A null or empty text has no detections and confidence 0. Rows are
    processed independently, without a shuffle, so duplicates are preserved.
    """
    scanned_df = expand_struct(
        docs,
        apply_arrow_udf(
            sanitize_text_column(text), LicenseScanner(signatures), _SCAN_RESULT_TYPE
        ),
    )
    unsuppressed = F.expr(
        "filter(detections, one -> NOT one.suppressed AND one.label IS NOT NULL)"
    )
    return scanned_df.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "confidence": F.coalesce(
                F.array_max(unsuppressed["confidence"]), F.lit(0.0)
            ),
        }
    )


class _Match(NamedTuple):
    first_word: int
    end_word: int
    signature: int


class LicenseScanner:
    """Computes the word count and license detections for each text in an array."""

    def __init__(self, signatures: Sequence[Signature]) -> None:
        if not signatures:
            raise ValueError("a scan needs at least one signature")
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )") for signature in signatures
        ]
        ids_by_keyword = defaultdict(list)
        for signature_id, signature in enumerate(signatures):
            ids_by_keyword[signature.keyword].append(signature_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, signature_ids in ids_by_keyword.items():
            self._keywords.add_word(keyword, tuple(signature_ids))
        self._keywords.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [self._scan(text) for text in texts.cast(pa.binary()).to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    def _scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        matches = sorted(self._matches(f" {b' '.join(words).decode()} "))
        if not matches:
            return len(words), []
        unsuppressed = self._standing(matches)
        spans = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
        detections = []
        for match in matches:
            label, kind, *_ = self._signatures[match.signature]
            word_range = match.first_word, match.end_word - match.first_word
            char_span = spans[match.first_word][0], spans[match.end_word - 1][1]
            metadata = label, kind.name, kind.confidence
            detections.append(
                (*metadata, *word_range, *char_span, match not in unsuppressed)
            )
        return len(words), detections

    def _matches(self, normalized_text: str) -> Iterator[_Match]:
        for signature_ids in {ids for _, ids in self._keywords.iter(normalized_text)}:
            for signature_id in signature_ids:
                word_idx = position = 0
                for match in self._patterns[signature_id].finditer(normalized_text):
                    word_idx += normalized_text.count(" ", position, match.start())
                    position = match.start()
                    yield _Match(word_idx, word_idx + match[0].count(" "), signature_id)

    def _standing(self, matches: Sequence[_Match]) -> set[_Match]:
        def get_priority(match: _Match) -> int:
            return self._signatures[match.signature].kind.priority

        def sort_key(match: _Match) -> tuple[int, int, int]:
            return (
                -get_priority(match),
                match.first_word - match.end_word,
                match.signature,
            )

        def suppresses(other: _Match, match: _Match) -> bool:
            contains = (
                other.first_word <= match.first_word
                and match.end_word <= other.end_word
            )
            return contains or get_priority(other) > get_priority(match)

        unsuppressed = set()
        matches_by_word = defaultdict(list)
        for match in sorted(matches, key=sort_key):
            span = range(match.first_word, match.end_word)
            if not any(
                suppresses(other, match)
                for word_idx in span
                for other in matches_by_word[word_idx]
            ):
                unsuppressed.add(match)
                for word_idx in span:
                    matches_by_word[word_idx].append(match)
        return unsuppressed
