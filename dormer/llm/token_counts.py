"""Incremental token counts that are updated on edits without re-encoding the whole document.

Each document has a segment tree whose leaves are short chunks of pre-tokens and whose nodes store
the character and token counts of their subtrees. An edit finds the affected leaves by character
offset. Only those leaves are re-encoded, and the sums on their paths to the root are updated.

The tree is a regular column, so an index can be stored as Parquet and edited later, using the same
tokenizer that built it.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate, batched, pairwise, zip_longest
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.llm.buffers import (
    count_per_run,
    get_list_offsets,
    lengths_to_offsets,
    concat_ranges,
    is_code_point_start,
)
from dormer.llm.byte_bpe import ByteBpe
from dormer.llm.parts import collect_in_parts
from dormer.llm.tasks import (
    apply_arrow_udf,
    sanitize_text_column,
    get_unique_column_name,
    expand_struct,
)
from dormer.operators.lookup import lookup
from dormer.sources.scratch import materialize

# Words per new leaf. A leaf is split when edits grow it to more than twice this size.
LEAF_WORDS = 24

_TOKEN_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_INDEX_RESULT_TYPE = pa.struct({"token_tree": _TOKEN_TREE_TYPE, "n_tokens": pa.int64()})
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), *_INDEX_RESULT_TYPE, ("reencoded_chars", pa.int64())]
)


def index_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `token_tree` and `n_tokens` for each full text. Null or empty text has 0 tokens."""
    index_fn = partial(_index_batch, tokenizer=tokenizer)
    return expand_struct(
        docs,
        apply_arrow_udf(sanitize_text_column("text"), index_fn, _INDEX_RESULT_TYPE),
    )


def apply_edits(
    index_df: DataFrame, tokenizer: ByteBpe, *, edits: str = "edits"
) -> DataFrame:
    """Apply edits, updating `text`, `token_tree` and `n_tokens` and adding `reencoded_chars`.

    `edits` names an array column of (start, length, replacement), in zero-based code points. Edits
    are applied sequentially and clamped to the text bounds. A null array, edit or start is a no-op;
    a null length deletes nothing and a null replacement inserts nothing. Null text is treated as
    empty. Rows are processed independently, without a shuffle.
    """
    document = F.struct(
        sanitize_text_column("text").alias("text"),
        "token_tree",
        F.col(edits).alias("edits"),
    )
    return expand_struct(
        index_df,
        apply_arrow_udf(
            document, partial(_edit_batch, tokenizer=tokenizer), _EDIT_RESULT_TYPE
        ),
    )


def apply_edit_log(
    index_df: DataFrame,
    edit_log: DataFrame,
    tokenizer: ByteBpe,
    *,
    edits_per_pass: int = 100_000,
) -> DataFrame:
    """Like `apply_edits`, for a table of edits: doc_id, sequence, start, length and replacement.

    Each document's edits are ordered by those columns, nulls last, and are not deduplicated. They
    apply to every row with that doc_id; edits with a null or unmatched id are ignored. Documents
    with more than `edits_per_pass` edits are processed in multiple passes to bound memory use.
    """
    sort_cols = ["sequence", "start", "length", "replacement"]
    valid_edits = edit_log.filter("doc_id IS NOT NULL")
    parts = materialize(
        collect_in_parts(valid_edits, "doc_id", sort_cols, edits_per_pass)
    )
    last_part = parts.agg(F.max("part")).first()[0] or 0

    edits_col = get_unique_column_name(index_df, "edits")
    prev_total_col = get_unique_column_name(index_df, "earlier")
    index_df = index_df.withColumn("reencoded_chars", F.lit(0))
    for part in range(last_part + 1):
        current_edits = parts.filter(F.col("part") == part).select("doc_id", "members")
        joined_df = lookup(
            index_df.select("doc_id", F.struct("*").alias("row")),
            current_edits,
            ["doc_id"],
        )
        input_df = joined_df.selectExpr(
            "row.*", f"members {edits_col}", f"row.reencoded_chars {prev_total_col}"
        )
        edited_df = apply_edits(input_df, tokenizer, edits=edits_col)
        total = F.col("reencoded_chars") + F.col(prev_total_col)
        index_df = edited_df.withColumn("reencoded_chars", total).drop(
            edits_col, prev_total_col
        )
        if part < last_part:
            index_df = materialize(index_df)
    return index_df


class _Document:
    """A text and its segment tree. Node 1 is the root, and node `i` has children `2i` and `2i + 1`.

    The text is stored per leaf, so an edit copies only the affected region.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        first_leaf = len(chars) // 2
        spans = pairwise(accumulate(chars[first_leaf:], initial=0))
        self.texts = [""] * first_leaf + [text[start:stop] for start, stop in spans]
        self.stale: set[int] = set()

    def replace(
        self, start: int, stop: int, replacement: str, tokenizer: ByteBpe
    ) -> None:
        """Replace a span of text and mark the affected leaves' token counts as stale."""
        start, stop = (
            min(max(position, 0), self.chars[1])
            for position in (start, max(start, stop))
        )
        # A pre-token boundary depends on its two adjacent characters, so one character of context
        # on each side of the edit keeps the region's outer boundaries valid.
        first = self._leaf_at(max(start - 1, 0))
        last = self._leaf_at(stop)
        region = "".join(self.texts[first : last + 1])
        region_start = self._start_of(first)
        words = tokenizer.split(
            region[: start - region_start] + replacement + region[stop - region_start :]
        )

        leaves = self._with_spare_leaves(first, last, len(words) // LEAF_WORDS)
        words_per_leaf = max(LEAF_WORDS, -(-len(words) // len(leaves)))
        if words_per_leaf > 2 * LEAF_WORDS:
            self._make_room(leaves, _chunk_words(words, LEAF_WORDS))
            return
        for leaf, text in zip_longest(
            leaves, _chunk_words(words, words_per_leaf), fillvalue=""
        ):
            self.texts[leaf] = text
            _update_leaf(self.chars, leaf, len(text))
        self.stale.update(leaves)

    def _with_spare_leaves(self, first: int, last: int, wanted: int) -> range:
        """Extend a leaf range over the empty leaves that follow it, up to `wanted` leaves in total."""
        stop = last + 1
        while stop < min(first + wanted, len(self.chars)) and not self.chars[stop]:
            stop += 1
        return range(first, stop)

    def _leaf_at(self, position: int) -> int:
        """Return the leaf containing `position`, or the last non-empty leaf if it is past the end."""
        node = 1
        position = min(position, self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node

    def _start_of(self, node: int) -> int:
        start = 0
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return start

    def _make_room(self, replaced_leaves: range, chunks: Sequence[str]) -> None:
        """Rebuild the tree with `chunks` in place of `replaced_leaves`. Other leaves keep their counts."""

        def get_nonempty_leaves(nodes: range) -> list[tuple[str, int, bool]]:
            nonempty = (node for node in nodes if self.chars[node])
            return [
                (self.texts[node], self.tokens[node], node in self.stale)
                for node in nonempty
            ]

        before = get_nonempty_leaves(range(len(self.chars) // 2, replaced_leaves.start))
        after = get_nonempty_leaves(range(replaced_leaves.stop, len(self.chars)))
        texts, tokens, stale_flags = zip(
            *before, *((text, 0, True) for text in chunks), *after
        )
        self.chars, self.tokens = _sums(list(map(len, texts))), _sums(tokens)
        first_leaf = len(self.chars) // 2
        self.texts = [*[""] * first_leaf, *texts, *[""] * (first_leaf - len(texts))]
        self.stale = {
            leaf for leaf, is_stale in enumerate(stale_flags, first_leaf) if is_stale
        }


def _sums(leaves: Sequence[int]) -> list[int]:
    """Build an array-backed segment tree of sums, padding the leaf count to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    level = nodes = [*leaves, *[0] * (width - len(leaves))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


def _update_leaf(nodes: list[int], leaf: int, value: int) -> None:
    delta, node = value - nodes[leaf], leaf
    while node:
        nodes[node] += delta
        node //= 2


def _chunk_words(words: Sequence[str], size: int) -> list[str]:
    return ["".join(chunk) for chunk in batched(words, size)]


def _index_batch(texts: pa.Array, tokenizer: ByteBpe) -> pa.StructArray:
    words, word_offsets = tokenizer.words(texts)
    n_leaves = -(-np.diff(word_offsets) // LEAF_WORDS)
    relative_starts = LEAF_WORDS * concat_ranges(np.zeros_like(n_leaves), n_leaves)
    leaf_boundaries = np.append(
        np.repeat(word_offsets[:-1], n_leaves) + relative_starts, word_offsets[-1]
    )

    token_counts = np.diff(
        get_list_offsets(tokenizer.encode_words(words.to_arrow()))[leaf_boundaries]
    ).tolist()
    byte_offsets = words.offsets[leaf_boundaries]
    char_counts = (
        np.diff(byte_offsets)
        - count_per_run(~is_code_point_start(words.data), byte_offsets)
    ).tolist()
    spans = pairwise(lengths_to_offsets(n_leaves).tolist())
    trees = (
        (_sums(char_counts[start:stop]), _sums(token_counts[start:stop]))
        for start, stop in spans
    )
    return pa.array([(tree, tree[1][1]) for tree in trees], _INDEX_RESULT_TYPE)


def _edit_batch(rows: pa.StructArray, tokenizer: ByteBpe) -> pa.StructArray:
    documents = []
    for row in rows.to_pylist():
        document = _Document(row["text"], **row["token_tree"])
        for edit in row["edits"] or ():
            if edit and edit["start"] is not None:
                stop = edit["start"] + (edit["length"] or 0)
                document.replace(
                    edit["start"], stop, edit["replacement"] or "", tokenizer
                )
        documents.append(document)

    # Re-encode all stale leaves in one call, once each regardless of how many edits touched them.
    stale_texts = [
        document.texts[leaf] for document in documents for leaf in document.stale
    ]
    token_counts = iter(
        tokenizer.encode(pa.array(stale_texts, pa.large_string()))
        .value_lengths()
        .tolist()
    )
    results = []
    for document in documents:
        for leaf in document.stale:
            _update_leaf(document.tokens, leaf, next(token_counts))
        tree = document.chars, document.tokens
        reencoded_chars = sum(document.chars[leaf] for leaf in document.stale)
        results.append(
            ("".join(document.texts), tree, document.tokens[1], reencoded_chars)
        )
    return pa.array(results, _EDIT_RESULT_TYPE)
