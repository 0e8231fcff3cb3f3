"""Contiguous NumPy string buffers for vectorized word processing without Python loops."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = b" \t\n\v\f\r"


class Strings(NamedTuple):
    """Byte strings stored contiguously; string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def cut(self, split_mask: np.ndarray) -> tuple["Strings", np.ndarray]:
        """Split before each masked byte; return the segments and per-string segment offsets."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Strings(self.data, offsets), np.searchsorted(offsets, self.offsets)

    def words(self, word_mask: np.ndarray) -> tuple["Strings", np.ndarray]:
        """Extract runs of masked bytes as words; return them with per-string word offsets."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        words = Strings(self.data[word_mask], lengths_to_offsets(lengths))
        return words, np.searchsorted(starts, self.offsets)


def get_utf8_buffers(texts: pa.Array) -> Strings:
    """Return the data and offset buffers of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Strings(data, offsets - offsets[0])


def is_byte_in(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in `byte_set`."""
    table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_run(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into `lists.flatten()`, treating nulls as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def concat_lists_per_run(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each run into a single list."""
    return build_list_array(lists.flatten(), get_list_offsets(lists)[offsets])


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive runs with at most `limit` elements, or one oversized run."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class WordCache:
    """Memoizes an expensive function of byte strings, computing it only on cache misses.

    Word frequencies are highly skewed, so this saves most of the work. When the cache exceeds
    `max_bytes` it evicts its newer half, since the words seen first tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._words[n_cached:])]
        )
        results = self._results.take(encoded.indices[n_cached:])
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
