"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison.

Distinct fingerprints are sorted by popcount and split into tiles. The popcount difference between
two fingerprints is a lower bound on their Hamming distance, so tile pairs whose popcounts differ
by more than the radius are pruned. The remaining pairs are distributed across tasks and compared
with XOR and popcount in NumPy.

That alone would be quadratic. Fingerprints within the radius must match on some whole blocks of
bits (Manku, Jain and Das Sarma, 2007), so tiles are built within groups that share a blocking key
with just enough bits to keep the group size stable. Neither optimization loses any matches.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormer.llm.buffers import (
    ASCII_WHITESPACE,
    is_byte_in,
    build_list_array,
    offsets_to_run_ids,
    get_utf8_buffers,
)
from dormer.llm.tasks import apply_arrow_udf, sanitize_text_column
from dormer.llm.words import build_shingles
from dormer.operators.components import connected_components
from dormer.operators.lookup import lookup
from dormer.operators.sizing import get_shuffle_partitions
from dormer.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4

_FINGERPRINT_BITS = 64
_SEED = 42

# Sized so that comparing one block of rows against a full tile fits in the CPU cache.
_ROWS_PER_BLOCK = 32


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint: the strict bitwise majority of shingle XXH64s.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. A text that is null or has no words gets fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_arrow_udf(sanitize_text_column(text_col), compute, pa.int64(), 1 << 20)


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` (16 hex digits) and `component_id`.

    Fingerprints within Hamming distance `radius` share an edge, and each connected component is
    identified by its minimum doc_id. Fingerprint 0 gets no special treatment. Duplicate rows and
    rows with null ids are preserved; a component with only null ids has a null `component_id`.
    Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("print"))
    )
    grouped_df = lookup(
        fingerprints,
        _find_component_representatives(fingerprints, F.col("doc_id"), radius),
        ["print"],
    )
    return grouped_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("leader", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to exactly one row per `group_near_duplicates` component, columns unchanged.

    Keeps the row with the minimum doc_id, nulls last. Ties are broken by text hash and then by the
    remaining columns. Exact duplicates are reduced to one row.
    """
    key_exprs = ["doc_id", F.xxhash64("text").alias("text_hash")]
    keys = ["doc_id", "text_hash"]
    fingerprints = materialize(
        docs.select(*key_exprs, fingerprint("text", shingle_words).alias("print"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *keys)
    members = lookup(
        fingerprints,
        _find_component_representatives(fingerprints, sort_key, radius),
        ["print"],
        "inner",
    )
    key_counts = members.groupBy(
        *keys, (sort_key == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        keyed_df = docs.select(*key_exprs, F.struct("*").alias("row"))
        return lookup(
            keyed_df,
            keys_df.select(*keys),
            keys,
            how,
            null_safe=True,
            profile=fingerprints,
        )

    deduplicated_df = filter_by_keys(duplicate_keys, "left_anti")
    if not (tied_keys := duplicate_keys.filter("leads")).isEmpty():
        window = Window.partitionBy(*keys).orderBy(F.col("row").cast("string"))
        ranked_df = filter_by_keys(tied_keys, "left_semi").withColumn(
            "copy", F.row_number().over(window)
        )
        deduplicated_df = deduplicated_df.union(
            ranked_df.filter("copy = 1").drop("copy")
        )
    return deduplicated_df.select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    *,
    tile_size: int = 2500,
    group_size: int = 16_384,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within `radius` bits.

    `fingerprints` must be a materialized DataFrame with one column of distinct fingerprints.
    `tile_size` and `group_size` only affect how the work is partitioned. A skewed group produces
    more tiles, and its tile pairs are distributed across tasks.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"the radius must be at least 0 and below {_FINGERPRINT_BITS}")
    key_bits = math.ceil(math.log2(max(fingerprints.count() / group_size, 1)))
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in build_key_masks(radius, key_bits))
    )
    exploded_df = fingerprints.toDF("print").select(
        "print", F.explode(masks).alias("mask")
    )
    entries = exploded_df.selectExpr(
        "mask", "print & mask AS key", "bit_count(print) AS ones", "print"
    )
    sorted_df = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    schema = "mask bigint, key bigint, fewest int, most int, prints array<bigint>"
    tiles = sorted_df.mapInArrow(partial(_split_into_tiles, size=tile_size), schema)
    tiles = materialize(tiles.withColumn("tile", F.monotonically_increasing_id()))

    pairs = tiles.alias("a").join(tiles.alias("b"), ["mask", "key"])
    candidate_pairs = pairs.filter(
        f"a.tile <= b.tile AND b.fewest - a.most <= {radius}"
    )
    n_partitions = min(get_shuffle_partitions(fingerprints), max(tiles.count(), 1))
    repartitioned_df = candidate_pairs.repartition(n_partitions, "a.tile", "b.tile")
    operands = repartitioned_df.selectExpr(
        "a.prints AS one", "b.prints AS other", "a.tile = b.tile AS same"
    )
    return operands.mapInArrow(
        partial(_compare_tiles, radius=radius), "one bigint, other bigint"
    )


def build_key_masks(radius: int, key_bits: int) -> list[int]:
    """Build `key_bits`-bit masks such that any `radius` bit flips leave at least one key unchanged.

    Bits are assigned round-robin to `radius + n` blocks, any `n` of which may be the unchanged
    ones. If there would be at least as many masks as groups per mask, a single zero mask is cheaper
    and is returned instead.
    """
    for n_matching in range(1, _FINGERPRINT_BITS - radius + 1):
        n_blocks = radius + n_matching
        if math.comb(n_blocks, n_matching) >= 1 << key_bits:
            break
        if n_matching * (_FINGERPRINT_BITS // n_blocks) >= key_bits:
            block_sets = combinations(range(n_blocks), n_matching)
            bits = [
                [b for b in range(_FINGERPRINT_BITS) if b % n_blocks in blocks][
                    :key_bits
                ]
                for blocks in block_sets
            ]
            return np.bitwise_or.reduce(np.int64(1) << np.array(bits), axis=1).tolist()
    return [0]


def _find_component_representatives(
    fingerprints: DataFrame, sort_key: Column, radius: int
) -> DataFrame:
    """Map each `print` to its component's minimum `sort_key`, omitting single-row components."""
    fingerprint_stats = fingerprints.groupBy("print").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("rows")
    )
    fingerprint_stats = materialize(fingerprint_stats)
    edges = find_spanning_edges(fingerprint_stats.select("print"), radius)
    components = materialize(connected_components(edges).toDF("print", "component"))
    duplicates = lookup(fingerprint_stats, components, ["print"]).filter(
        "rows > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "print"))
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    joined_df = lookup(
        duplicates.select("print", "component"), representatives, ["component"]
    )
    return materialize(joined_df.select("print", "leader"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    strings = get_utf8_buffers(pc.ascii_lower(texts))
    words, word_offsets = strings.words(~is_byte_in(strings.data, ASCII_WHITESPACE))
    shingles, offsets = build_shingles(words.to_arrow(), word_offsets, shingle_words)
    digests = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    )

    # Building per-text byte histograms takes 8 passes, versus 64 for counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = 256 * offsets_to_run_ids(offsets)
    n_shingles = np.diff(offsets)[:, None]
    majority_bytes = []
    for column in hash_bytes.T:
        counts = np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        majority_bytes.append(
            np.packbits(2 * (counts @ byte_to_bits) > n_shingles, axis=1)
        )
    return pa.array(np.hstack(majority_bytes).view("<i8").ravel())


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split each (mask, key) group of sorted entries into tiles of up to `size` fingerprints."""
    for batch in batches:
        mask, key, popcounts, fingerprints = (
            column.to_numpy() for column in batch.columns
        )
        boundaries = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
        groups = pairwise([0, *boundaries, len(fingerprints)])
        starts = np.concatenate(
            [np.arange(start, stop, size) for start, stop in groups]
        )
        offsets = np.append(starts, len(fingerprints))
        popcount_bounds = {
            "fewest": popcounts[starts],
            "most": popcounts[offsets[1:] - 1],
        }
        group_keys = {"mask": mask[starts], "key": key[starts]}
        yield pa.record_batch(
            {
                **group_keys,
                **popcount_bounds,
                "prints": build_list_array(fingerprints, offsets),
            }
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for left, right, is_same_tile in zip(*batch.columns):
            tiles = (tile.values.to_numpy().view(np.uint64) for tile in (left, right))
            edges.append(
                _find_edges_between_tiles(*tiles, is_same_tile.as_py(), radius)
            )
        yield pa.record_batch(
            list(np.hstack(edges).view(np.int64)), names=["one", "other"]
        )


def _find_edges_between_tiles(
    left: np.ndarray, right: np.ndarray, is_same_tile: bool, radius: int
) -> np.ndarray:
    """Return at most one edge per fingerprint in two tiles, regardless of how many pairs match."""
    left_popcounts, right_popcounts = (
        np.bitwise_count(tile).astype(int) for tile in (left, right)
    )
    nodes = left if is_same_tile else np.concatenate([left, right])
    roots = np.arange(len(nodes))
    for start in range(0, len(left), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        low = start if is_same_tile else 0
        high = np.searchsorted(
            right_popcounts, left_popcounts[block][-1] + radius, "right"
        )
        within_radius = np.bitwise_count(left[block, None] ^ right[low:high]) <= radius
        if is_same_tile:
            np.fill_diagonal(within_radius, False)
        if within_radius.any():
            left_idx, right_idx = np.nonzero(within_radius)
            roots = _merge_components(
                roots, start + left_idx, len(nodes) - len(right) + low + right_idx
            )
    is_non_root = nodes[roots] != nodes
    return np.stack([nodes[roots][is_non_root], nodes[is_non_root]])


def _merge_components(
    roots: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the minimum index in its component."""
    while np.any((edge_roots := roots[[left_nodes, right_nodes]])[0] != edge_roots[1]):
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots
