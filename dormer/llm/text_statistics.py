"""Text statistics for quality filtering. Words are split on ASCII whitespace."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from dormer.llm.buffers import (
    ASCII_WHITESPACE,
    count_per_run,
    is_byte_in,
    offsets_to_run_ids,
    get_utf8_buffers,
)
from dormer.llm.tasks import apply_arrow_udf, build_struct_array, sanitize_text_column

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}

STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
)

_STATISTICS_TYPE = pa.struct(dict.fromkeys(STATISTICS, pa.int64()))

_REPEAT_WINDOW = 8


def compute_text_statistics(text_col: str) -> Column:
    """Return a struct of exact counts over the full text. All are 0 for null or empty text.

    n_words, n_distinct_words   total and distinct words (case-sensitive)
    word_chars                  code points in words
    n_symbols                   characters in #*$%&|<>
    n_capitals, n_digits, n_punctuation   ASCII characters in each class
    n_lines, n_dup_lines        non-blank lines, and those that duplicate an earlier line
    n_repeat_words              words covered by an 8-gram that occurs more than once in the text
    n_top_word                  occurrences of the most frequent word
    n_stutters                  words identical to the preceding word
    """
    return apply_arrow_udf(
        sanitize_text_column(text_col),
        _compute_batch_statistics,
        _STATISTICS_TYPE,
        256 << 10,
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    strings = get_utf8_buffers(texts)
    words, word_offsets = strings.words(~is_byte_in(strings.data, ASCII_WHITESPACE))
    byte_offsets = words.offsets[word_offsets]

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return count_per_run(is_byte_in(words.data, byte_values), byte_offsets)

    counts = {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(byte_offsets) - count_bytes(bytes(range(0x80, 0xC0))),
        **{
            name: count_bytes(chars.encode())
            for name, chars in _CHARACTER_CLASSES.items()
        },
        **_count_lines(strings.to_arrow()),
        **_count_repetitions(words.to_arrow(), word_offsets),
    }
    return build_struct_array(_STATISTICS_TYPE, *(counts[name] for name in STATISTICS))


def _count_lines(texts: pa.Array) -> dict[str, list[int]]:
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in texts.to_pylist()
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _count_repetitions(
    words: pa.Array, word_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    # Word ids are scoped to a single text, so repeats are never counted across texts.
    n_texts = len(word_offsets) - 1
    radix = len(words) + 1
    vocab_ids = words.dictionary_encode().indices.to_numpy()
    word_ids, distinct_keys = pd.factorize(
        offsets_to_run_ids(word_offsets) * radix + vocab_ids, size_hint=radix
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_keys // radix, np.bincount(word_ids))

    # Factorizing pairs of adjacent n-grams doubles their length with no risk of hash collisions.
    ngram_ids, length = word_ids, 1
    while length < _REPEAT_WINDOW:
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-length] * radix + ngram_ids[length:], size_hint=radix
        )
        length *= 2
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)[:, None]
        + np.arange(length)
    ] = True
    return {
        "n_repeat_words": count_per_run(is_repeated, word_offsets),
        "n_distinct_words": np.bincount(distinct_keys // radix, minlength=n_texts),
        "n_top_word": top_word_counts,
        "n_stutters": count_per_run(word_ids[1:] == word_ids[:-1], word_offsets),
    }
