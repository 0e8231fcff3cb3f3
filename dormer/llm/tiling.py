"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of tokens."""

from typing import NamedTuple

import numpy as np

# Any large odd base works: it is invertible modulo 2**64, where NumPy's uint64 wraps around.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A contiguous token sequence that occurs in both the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class RollingHashes:
    """Karp-Rabin hashes of a token sequence, computed in O(1) per window of any length.

    Negative tokens are marked on initialization, so they never match.
    """

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = tokens < 0
        weighted = (tokens + 1).astype(np.uint64) * _compute_powers(
            _HASH_BASE, len(tokens)
        )
        self._sums = np.cumulative_sum(weighted, include_initial=True)
        self._shifts = _compute_powers(_HASH_BASE_INVERSE, len(tokens))

    def unmarked_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all `length`-token windows with no marked tokens."""
        marked_counts = np.cumulative_sum(
            self.marked, dtype=np.int32, include_initial=True
        )
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least `min_match` tokens.

    Tiles never overlap and may appear in any order in the text. Ties are broken by the earliest
    position in the pattern, then the earliest position in the text.
    """
    pattern_hashes = RollingHashes(pattern)
    text_hashes = RollingHashes(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while tile := _find_longest_match(
        pattern_hashes, text_hashes, min_match, max_length
    ):
        pattern_hashes.marked[tile.pattern_start : tile.pattern_start + tile.length] = (
            True
        )
        text_hashes.marked[tile.text_start : tile.text_start + tile.length] = True
        tiles.append(tile)
        max_length = tile.length
    return tiles


def _find_longest_match(
    pattern: RollingHashes, text: RollingHashes, low: int, high: int
) -> Tile | None:
    """Binary search for the longest match, trying `high` first as a fast path for exact copies."""
    longest, length = None, high
    while low <= high:
        if tile := _find_first_match(pattern, text, length):
            longest, low = tile, length + 1
        else:
            high = length - 1
        length = (low + high) // 2
    return longest


def _find_first_match(
    pattern: RollingHashes, text: RollingHashes, length: int
) -> Tile | None:
    pattern_starts, pattern_hashes = pattern.unmarked_windows(length)
    if not len(pattern_hashes):
        return None
    text_starts, text_hashes = text.unmarked_windows(length)
    is_candidate = np.isin(pattern_hashes, text_hashes)
    for pattern_start, window_hash in zip(
        pattern_starts[is_candidate].tolist(), pattern_hashes[is_candidate]
    ):
        window = pattern.tokens[pattern_start : pattern_start + length]
        for text_start in text_starts[text_hashes == window_hash].tolist():
            if np.array_equal(window, text.tokens[text_start : text_start + length]):
                return Tile(pattern_start, text_start, length)
    return None


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
