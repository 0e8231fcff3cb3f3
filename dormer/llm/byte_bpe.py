"""Text encoding with the `tokenizers` library, cached per distinct word."""

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dormer.llm.buffers import (
    ASCII_WHITESPACE,
    Strings,
    WordCache,
    iter_bounded_slices,
    is_byte_in,
    concat_lists_per_run,
    build_list_array,
    lengths_to_offsets,
    get_utf8_buffers,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORD_BOUNDARY = re.compile(r"(?<=[^\s\N{MONGOLIAN VOWEL SEPARATOR}])(?=[ \t\n\v\f\r])")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\xc2\x80\x81\x9a\xa0"

_BYTES_PER_CALL = 4096


class ByteBpe:
    """A serializable tokenizer for Spark tasks. It adds no special tokens and never truncates.

    The byte-level pre-tokenizer always ends a pre-token where whitespace follows non-whitespace,
    and uses no lookbehind. Splitting a text there and concatenating the token ids of its words is
    therefore equivalent to encoding it whole. Other tokenizer types treat each text as one word.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.cuts_at_spaces = _cuts_at_spaces(json.loads(self._definition))
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        words, word_offsets = self.words(texts)
        return concat_lists_per_run(self.encode_words(words.to_arrow()), word_offsets)

    def words(self, texts: pa.Array) -> tuple[Strings, np.ndarray]:
        """Return the words, including leading whitespace, and per-text word offsets."""
        strings = get_utf8_buffers(texts)
        is_space, can_end_word = _find_spaces_and_word_ends(strings.data)
        return strings.cut(is_space & can_end_word[:-1] & self.cuts_at_spaces)

    def split(self, text: str) -> list[str]:
        """Split a single text into words."""
        return _WORD_BOUNDARY.split(text) if self.cuts_at_spaces else [text]

    @cached_property
    def encode_words(self) -> WordCache:
        """A memoized function that maps an array of words to their token ids."""
        return WordCache(self._encode_new_words)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        strings = get_utf8_buffers(words)
        is_space, can_end_word = _find_spaces_and_word_ends(strings.data)
        is_inner = (
            is_space[strings.offsets[:-1]]
            & can_end_word[strings.offsets[1:]]
            & self.cuts_at_spaces
        )
        outer_ids = [self._ids(word) for word in words.filter(~is_inner).to_pylist()]
        encoded = [
            self._encode_inner_words(words.filter(is_inner)),
            pa.array(outer_ids, TOKEN_IDS_TYPE),
        ]
        indices = (
            np.where(
                is_inner, np.cumsum(is_inner), is_inner.sum() + np.cumsum(~is_inner)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_inner_words(self, words: pa.Array) -> pa.Array:
        """Batch-encode words whose boundaries survive concatenation, hundreds per call."""
        data, offsets = get_utf8_buffers(words)
        batches = iter_bounded_slices(offsets, _BYTES_PER_CALL)
        texts = (
            data[offsets[batch.start] : offsets[batch.stop]].tobytes()
            for batch in batches
        )
        token_ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), np.int32)
        return build_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token byte lengths, indexed by id. The vocabulary stores each byte as one character."""
        lengths = np.zeros(self.largest_id + 1, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            lengths[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in ("_definition", "cuts_at_spaces", "largest_id")
        }


def _find_spaces_and_word_ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of ASCII whitespace bytes and of offsets guaranteed to follow non-whitespace."""
    is_space = is_byte_in(data, ASCII_WHITESPACE)
    can_end_word = np.concatenate([[False], ~is_space])
    can_end_word[2:] &= ~(
        is_byte_in(data[:-1], _UNICODE_SPACE_BYTES) & (data[1:] >= 0x80)
    )
    return is_space, can_end_word


def _cuts_at_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )
