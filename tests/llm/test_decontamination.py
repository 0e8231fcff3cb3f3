"""Test greedy tiling against brute force, and detection of reordered synthetic benchmark items."""

import re
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dormer.llm.decontamination import drop_contaminated, flag_contaminated
from dormer.llm.queries import benchmark_contamination
from dormer.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, table

ITEMS_SCHEMA = "item_id bigint, text string"
WORDS = [f"w{i}" for i in range(40)]
ITEM_TEXT = " ".join(WORDS)

tokens = st.lists(st.integers(-1, 2), max_size=25)


def compute_reference_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, None], [*text, -1], []

    def get_match_sort_key(pattern_start, text_start):
        length = 0
        while pattern[pattern_start + length] == text[text_start + length] != -1:
            length += 1
        return -length, pattern_start, text_start

    while True:
        length, pattern_start, text_start = min(
            get_match_sort_key(i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        if (length := -length) < min_match:
            return tiles
        tiles.append((pattern_start, text_start, length))
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [-1] * length


@given(tokens, tokens, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    tiles = find_greedy_tiles(np.array(pattern, int), np.array(text, int), min_match)
    assert tiles == compute_reference_tiles(pattern, text, min_match)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_flags_reordered_copies_and_ignores_low_coverage_matches(spark, block_bytes):
    reordered = " and also ".join(
        " ".join(chunk) for chunk in list(batched(WORDS, 5))[::-1]
    )
    other_items = [prose(f"item {i}", 20) for i in range(4)]
    texts = [
        f"{prose(1, 20_000)} {ITEM_TEXT}",
        reordered,
        "; ".join(WORDS).upper(),
        " ".join(WORDS[:20]),
        " ".join(WORDS[:19] * 5),
        " ".join(WORDS[::-1]),
        " ".join(other_items),
    ]
    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(7, ITEM_TEXT), (7, ITEM_TEXT), *enumerate(other_items)]
    )
    rows = collect_sorted_by_id(
        flag_contaminated(
            documents(spark, texts), benchmark_df, block_bytes=block_bytes
        )
    )
    matches_per_doc = [
        [(match["item_id"], match["coverage"]) for match in row["matches"]]
        for row in rows
    ]
    assert matches_per_doc == [
        *[[(7, 1)]] * 3,
        [(7, 0.5)],
        [],
        [],
        [(3, 1), (2, 1), (1, 1), (0, 1)],
    ]
    assert [row["contaminated"] for row in rows] == [
        bool(matches) for matches in matches_per_doc
    ]
    assert rows[0]["matches"][0]["tiles"] == [
        {"item_word": 0, "doc_word": 20_000, "n_words": 40}
    ]
    assert [tile["doc_word"] for tile in rows[1]["matches"][0]["tiles"]] == [
        *range(49, -1, -7)
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "found", "matches", "contaminated"
    )
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, None), (2, ""), (3, "two words"), (None, "echo " * 30)],
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert [
        row["text"] for row in collect_sorted_by_id(flagged_df) if row["contaminated"]
    ] == ["echo " * 3000]
    assert "Exchange" not in get_executed_plan(flagged_df)
    clean_rows = [
        row for row in collect_sorted_by_id(docs_df) if row["text"] != "echo " * 3000
    ]
    assert collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df)) == clean_rows
    assert collect_sorted_by_id(
        drop_contaminated(docs_df, table(spark, ITEMS_SCHEMA, []))
    ) == collect_sorted_by_id(docs_df)
    assert flag_contaminated(documents(spark, []), benchmark_df).isEmpty()


def test_flags_only_sample_documents_containing_a_full_item(spark, data_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(item) for item in stored(data_dir, "benchmark")]
    texts = map(normalize_text, stored(data_dir, "documents"))
    flags = [
        row["contaminated"]
        for row in collect_sorted_by_id(benchmark_contamination(spark, data_dir))
    ]
    assert flags == [any(item in text for item in items) for text in texts] and any(
        flags
    )
