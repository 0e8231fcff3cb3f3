"""Vectorized tokenization and shingling.

Each function returns one flat array for all texts, plus each text's offset into that array.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dormer.llm.buffers import (
    is_byte_in,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Matches a non-ASCII separator, or a character from a script written without spaces.
_TOKEN_BOUNDARY_PATTERN = (
    r"[^\p{L}\p{N}\p{M}\x00-\x7f]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens, one per character in unspaced scripts."""
    buffers = get_utf8_buffers(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _TOKEN_BOUNDARY_PATTERN, r" \1 "
        )
    )
    tokens, offsets = buffers.words(is_byte_in(buffers.data, WORD_BYTES))
    return tokens.to_arrow(), offsets


def build_shingles(
    tokens: pa.Array, offsets: np.ndarray, size: int
) -> tuple[pa.Array, np.ndarray]:
    """Build space-joined n-grams of `size` tokens. A shorter, non-empty text yields one shingle."""
    if size == 1:
        return tokens, offsets
    n_tokens = np.diff(offsets)
    n_shingles = np.maximum(n_tokens - size + 1, n_tokens > 0)
    sizes = np.repeat(np.minimum(n_tokens, size), n_shingles)
    shingle_tokens = tokens.take(
        concat_ranges(concat_ranges(offsets[:-1], n_shingles), sizes)
    )
    shingles = pc.binary_join(
        build_list_array(shingle_tokens, lengths_to_offsets(sizes)),
        pa.scalar(b" ", tokens.type),
    )
    return shingles, lengths_to_offsets(n_shingles)
