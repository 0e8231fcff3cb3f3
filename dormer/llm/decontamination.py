"""Detect documents that contain a benchmark item, even if its passages are reordered.

Documents and items are tokenized into lowercase words without punctuation. Each document's n-grams
of `min_match` words (seeds) are joined with those of the items. If the shared seeds could cover
enough of an item, the pair is compared by greedy string tiling. The item's *coverage* is the
fraction of its words inside tiles. Tiles consist of shared seeds, so the prefilter drops no matches.

The join uses a broadcast index of the benchmark, so neither the corpus nor its seeds are shuffled,
and even a passage shared by a third of all documents causes no join skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.llm.buffers import concat_ranges
from dormer.llm.tasks import (
    apply_arrow_udf,
    sanitize_text_column,
    get_unique_column_name,
    expand_struct,
)
from dormer.llm.tiling import RollingHashes, find_greedy_tiles
from dormer.llm.words import tokenize
from dormer.operators.lookup import lookup
from dormer.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A block's index uses about eight times the size of its text in memory on each worker.
BLOCK_BYTES = 16 << 20

_TILE_TYPE = pa.struct(
    {"item_word": pa.int32(), "doc_word": pa.int32(), "n_words": pa.int32()}
)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated` and `matches` by comparing documents with a benchmark (item_id, text).

    A match is an item with at least `min_coverage` in the document. It has coverage, item_id and
    tiles (item_word, doc_word, n_words; zero-based). Matches are sorted by those fields, descending.

    Texts are searched in full. Documents and items that are null or shorter than `min_match` words
    never match. Duplicate documents are preserved; items are deduplicated. A benchmark larger than
    `block_bytes` is split into blocks of about that size, each requiring one scan of the documents.
    """
    matches_col = get_unique_column_name(docs, "found")
    matched_df = _with_matches(
        docs, benchmark, matches_col, min_match, min_coverage, block_bytes
    )
    result = F.struct(
        (F.size(matches_col) > 0).alias("contaminated"),
        F.col(matches_col).alias("matches"),
    )
    return expand_struct(matched_df, result).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving the input schema."""
    matches_col = get_unique_column_name(docs, "found")
    matched_df = _with_matches(
        docs, benchmark, matches_col, min_match, min_coverage, block_bytes
    )
    return matched_df.filter(F.size(matches_col) == 0).drop(matches_col)


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matches_col: str,
    min_match: int,
    min_coverage: float,
    block_bytes: int,
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items_df = benchmark.select(
        "item_id", sanitize_text_column("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)

    def match_block(df: DataFrame, block_id: int, output_col: str) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = _SeedIndex(block_df.toArrow(), min_match, min_coverage)
        return df.withColumn(
            output_col,
            apply_arrow_udf(sanitize_text_column("text"), index, index.result, 2 << 20),
        )

    matched_df = match_block(docs, 0, matches_col)
    if n_blocks > 1:
        # For the remaining blocks, materialize only the few matches and join them back by text hash.
        join_key = F.sha2(sanitize_text_column("text"), 256).alias("key")
        extra_matches_df = None
        for block_id in range(1, n_blocks):
            scanned_df = match_block(docs.select("text"), block_id, "found")
            block_matches_df = materialize(
                scanned_df.select(
                    join_key, F.explode("found").alias("match")
                ).distinct()
            )
            extra_matches_df = (
                block_matches_df
                if extra_matches_df is None
                else extra_matches_df.union(block_matches_df)
            )
        lookup_df = materialize(
            extra_matches_df.groupBy("key").agg(
                F.collect_list("match").alias("further")
            )
        )
        keyed_df = matched_df.select(join_key, F.struct("*").alias("row"))
        joined_df = lookup(keyed_df, lookup_df, ["key"], profile=docs.select(join_key))
        all_matches = F.concat(
            F.col("row")[matches_col], F.coalesce("further", F.array())
        )
        matched_df = joined_df.select(
            F.col("row").withField(matches_col, all_matches).alias("row")
        ).select("row.*")
    return matched_df.withColumn(matches_col, F.sort_array(matches_col, asc=False))


class _SeedIndex:
    """An inverted index of one benchmark block, with items as word ids and seeds sorted by hash."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float) -> None:
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._item_ids = items["item_id"].to_pylist()
        match_fields = {"coverage": pa.float64(), "item_id": items["item_id"].type}
        self.result = pa.list_(
            pa.struct({**match_fields, "tiles": pa.list_(_TILE_TYPE)})
        )

        words, word_offsets = tokenize(items["text"].combine_chunks())
        self._vocabulary = words.unique()
        self._lengths = np.diff(word_offsets)
        self._tokens, self._offsets = self._numbered(words, word_offsets)
        starts, hashes = RollingHashes(self._tokens).unmarked_windows(min_match)
        order = np.argsort(hashes)
        self._seeds, posting_offsets = np.unique(hashes[order], return_index=True)
        self._places = starts[order]
        self._first_places = np.append(posting_offsets, len(order))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        tokens, offsets = self._numbered(*tokenize(texts))
        starts, hashes = RollingHashes(tokens).unmarked_windows(self._min_match)
        seed_ids = np.searchsorted(self._seeds, hashes)
        is_hit = seed_ids < len(self._seeds)
        is_hit[is_hit] = self._seeds[seed_ids[is_hit]] == hashes[is_hit]
        starts = starts[is_hit]
        seed_ids = seed_ids[is_hit]

        matches: list[list[tuple]] = [[]] * len(texts)
        hit_offsets = np.searchsorted(starts, offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)).tolist():
            hits = slice(hit_offsets[row], hit_offsets[row + 1])
            doc_tokens = tokens[offsets[row] : offsets[row + 1]]
            matches[row] = self._matches(
                doc_tokens, starts[hits] - offsets[row], seed_ids[hits]
            )
        return pa.array(matches, self.result)

    def _numbered(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map words to ids, using -1 for out-of-vocabulary words and as a text terminator."""
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        return np.insert(word_ids, word_offsets[1:], -1), word_offsets + np.arange(
            len(word_offsets)
        )

    def _matches(
        self, doc_tokens: np.ndarray, starts: np.ndarray, seed_ids: np.ndarray
    ) -> list[tuple]:
        candidates = self._candidates(np.unique(seed_ids))
        if not candidates:
            return []
        # Only words in shared seeds can be tiled, so collapse each gap to a single sentinel.
        seed_mask = np.zeros(len(doc_tokens), bool)
        seed_mask[concat_ranges(starts, np.full(len(starts), self._min_match))] = True
        positions = np.flatnonzero(seed_mask | np.roll(seed_mask, 1))
        compacted_tokens = np.where(seed_mask, doc_tokens, -1)[positions]

        matches = []
        for item_idx in candidates:
            item_tokens = self._tokens[
                self._offsets[item_idx] : self._offsets[item_idx + 1] - 1
            ]
            tiles = find_greedy_tiles(item_tokens, compacted_tokens, self._min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= self._min_coverage:
                doc_tiles = [
                    (item_start, positions[compacted_start], n)
                    for item_start, compacted_start, n in sorted(tiles)
                ]
                matches.append((coverage, self._item_ids[item_idx], doc_tiles))
        return matches

    def _candidates(self, seed_ids: np.ndarray) -> list[int]:
        """Return indices of items that these possibly overlapping seeds cover to `min_coverage`."""
        starts = self._first_places[seed_ids]
        positions = np.sort(
            self._places[
                concat_ranges(starts, self._first_places[seed_ids + 1] - starts)
            ]
        )
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self._min_match), self._min_match
        )
        hit_items = np.searchsorted(self._offsets, positions, "right") - 1
        item_indices, item_offsets = np.unique(hit_items, return_index=True)
        coverage = (
            np.add.reduceat(newly_covered, item_offsets) / self._lengths[item_indices]
        )
        return item_indices[coverage >= self._min_coverage].tolist()
