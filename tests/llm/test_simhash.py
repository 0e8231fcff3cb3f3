"""Test SimHash fingerprints and connected components against an all-pairs Python reference."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dormer.llm.queries import near_duplicate_groups
from dormer.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_key_masks,
    find_spanning_edges,
)
from dormer.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_hamming_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= radius
    ]


def compute_reference_groups(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_radius(set(fingerprints), 4)
    )
    component_ids = {}
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            component_ids.setdefault(components[fingerprint], doc_id),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 30))
@settings(deadline=None)
def test_at_least_one_key_mask_excludes_all_flipped_bits(flipped_bits, key_bits):
    masks = build_key_masks(len(flipped_bits), key_bits)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)
    assert masks == [0] or {(mask % 2**64).bit_count() for mask in masks} == {key_bits}


@pytest.mark.parametrize("radius, group_size", [(4, 10_000), (4, 20), (1, 5)])
def test_tiled_search_matches_brute_force_components(
    spark, as_if_large, radius, group_size
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, 2**63}
    while len(fingerprints) < 900:
        base_fingerprint = (
            rng.getrandbits(64)
            if rng.random() < 0.2
            else rng.choice(list(fingerprints))
        )
        fingerprints.add(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    # Add a dense cluster that falls into a single bucket under most masks.
    fingerprints |= {
        0xABCDEF << 40 | 1 << a | 1 << b for a in range(20) for b in range(20)
    }

    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = materialize(
        table(spark, "print bigint", zip(signed_fingerprints))
    )
    signed_edges = collect_sorted_rows(
        find_spanning_edges(
            fingerprints_df, radius, tile_size=50, group_size=group_size
        )
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_hamming_radius(fingerprints, radius)
    )


def test_handles_edge_cases_and_skewed_duplicate_groups(spark, as_if_large):
    long_text = prose("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} and more",
        long_text.title(),
        *map(prose, range(20)),
        *["A  b c"] * 17,
    ]
    rows = [
        *enumerate(texts),
        (49, texts[-1]),
        (None, "a b\nc"),
        (None, "nameless and alone"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "print", "fingerprint", "component_id"
    )
    grouped_rows = collect_sorted_rows(group_near_duplicates(docs_df))
    assert sorted(grouped_rows, key=str) == sorted(
        compute_reference_groups(rows), key=str
    )
    assert grouped_rows[11][2] == 10


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose("long", 5000)
    expected_rows = [
        (1, long_text),
        (2, None),
        (3, "twice"),
        (3, "same id"),
        (None, "nameless"),
    ]
    duplicate_rows = [
        (7, f"{long_text} more"),
        (None, long_text),
        (4, ""),
        (3, "twice"),
        (None, "nameless"),
    ]
    conflicting_columns = "row", "text_hash", "copy", "count", "_salt"
    docs_df, expected_df = (
        add_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, rows), *conflicting_columns
        )
        for rows in (duplicate_rows + expected_rows, expected_rows)
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_data_groups_match_reference(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(data_dir, "documents")]
    assert collect_sorted_rows(
        near_duplicate_groups(spark, data_dir)
    ) == compute_reference_groups(rows)
