"""Test that incrementally updated token counts match a full re-encode of the edited text."""

import random

from dormer.llm.token_counts import apply_edit_log, apply_edits, index_tokens
from dormer.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import table

EDITED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, edits array<struct<start:int,length:int,replacement:string>>"
EDIT_LOG_SCHEMA = (
    "doc_id bigint, sequence int, start int, length int, replacement string"
)
REPLACEMENT_TEXTS = [
    "",
    " ",
    "  ",
    "\n",
    "\xa0",
    "s",
    "'ll",
    "漢😀",
    " a b ",
    "<|endoftext|>",
    prose(0, 200),
]


def apply_reference_edits(text, edits):
    text = text or ""
    for start, length, replacement in filter(None, edits or ()):
        if start is not None:
            stop = max(start + max(length or 0, 0), 0)
            text = text[: max(start, 0)] + (replacement or "") + text[stop:]
    return text


def assert_valid_count_tree(row, encode):
    """Assert that leaf counts match their text spans and each parent is the sum of its children."""
    char_counts, token_counts = row["token_tree"].values()
    n_leaves, offset = len(char_counts) // 2, 0
    for n_chars, n_tokens in zip(char_counts[n_leaves:], token_counts[n_leaves:]):
        assert n_tokens == len(encode((row["text"] or "")[offset : offset + n_chars]))
        offset += n_chars
    for nodes in (char_counts, token_counts):
        assert all(
            nodes[i] == nodes[2 * i] + nodes[2 * i + 1] for i in range(1, n_leaves)
        )
    assert offset == len(row["text"] or "")
    assert row["n_tokens"] == token_counts[1] == len(encode(row["text"]))


def test_random_edits_match_reference(spark, tokenizer, plain_ids):
    rng, rows = random.Random(1), []
    for doc_id in range(200):
        text = prose(doc_id, rng.choice([0, 3, 24, 25, 150]))
        edits = [
            (rng.randint(-2, len(text) + 2), rng.choice([0, 1, 2, 9, 400]), replacement)
            for replacement in rng.choices(REPLACEMENT_TEXTS, k=rng.randint(1, 12))
        ]
        rows.append((doc_id, text, edits))
    result = collect_sorted_by_id(
        apply_edits(
            index_tokens(table(spark, EDITED_DOCUMENTS_SCHEMA, rows), tokenizer),
            tokenizer,
        )
    )
    for (_, text, edits), row in zip(rows, result, strict=True):
        assert row["text"] == apply_reference_edits(text, edits)
        assert_valid_count_tree(row, plain_ids)


def test_small_edits_near_leaf_boundary_keep_tree_valid(spark, tokenizer, plain_ids):
    text = " ab" * 24 + "\n\n cd" + " ef" * 24
    edits = [
        (start, length, replacement)
        for start in range(69, 77)
        for length in (0, 1, 2)
        for replacement in REPLACEMENT_TEXTS[:7]
    ]
    docs_df = table(
        spark,
        EDITED_DOCUMENTS_SCHEMA,
        [(doc_id, text, [edit]) for doc_id, edit in enumerate(edits)],
    )
    for row in collect_sorted_by_id(
        apply_edits(index_tokens(docs_df, tokenizer), tokenizer)
    ):
        assert_valid_count_tree(row, plain_ids)


def test_insertions_use_spare_leaves_to_limit_reencoding(spark, tokenizer, plain_ids):
    text = prose("log", 3200)
    append_edits = [(10**9, 0, f" line {i}.\n") for i in range(1000)]
    delete_insert_edits = [
        (500, 3000, ""),
        *((500 + 5 * i, 0, " more") for i in range(300)),
    ]
    docs_df = table(
        spark,
        EDITED_DOCUMENTS_SCHEMA,
        [(0, text, append_edits), (1, text, delete_insert_edits)],
    )
    result = collect_sorted_by_id(
        apply_edits(index_tokens(docs_df, tokenizer), tokenizer)
    )
    for edits, row in zip([append_edits, delete_insert_edits], result, strict=True):
        assert row["text"] == apply_reference_edits(text, edits)
        assert (
            row["reencoded_chars"]
            < sum(len(replacement) for _, _, replacement in edits) + 1000
        )
        assert_valid_count_tree(row, plain_ids)


def test_handles_edge_cases_with_bounded_reencoding(spark, tokenizer, plain_ids):
    edge_case_edits = [
        None,
        (None, 3, "x"),
        (2, None, "new"),
        (0, 1, None),
        (1, -5, ""),
    ]
    rows = [
        (doc_id, text, edge_case_edits) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(98, "left alone", None), (None, None, [])]
    docs_df = add_conflicting_columns(
        table(spark, EDITED_DOCUMENTS_SCHEMA, rows), "n_tokens", "token_tree", "fields"
    )
    result = collect_sorted_by_id(
        apply_edits(index_tokens(docs_df, tokenizer), tokenizer)
    )
    for (_, text, edits), row in zip(rows, result, strict=True):
        assert row["text"] == apply_reference_edits(text, edits) and row["fields"] == [
            "mine"
        ]
        assert_valid_count_tree(row, plain_ids)
    longest_row, unedited_row, _ = result[-3:]
    assert (
        0 < longest_row["reencoded_chars"] < 300
        and unedited_row["reencoded_chars"] == 0
    )
    assert apply_edits(
        index_tokens(table(spark, EDITED_DOCUMENTS_SCHEMA, []), tokenizer), tokenizer
    ).isEmpty()


def test_applies_edit_log_to_materialized_index_in_multiple_passes(
    spark, tokenizer, plain_ids
):
    texts = [prose("busy"), prose("quiet"), None]
    index_df = materialize(
        index_tokens(
            add_conflicting_columns(documents(spark, texts), "edits"), tokenizer
        )
    )
    hot_doc_edits = [(7 * i, i % 3, f"<{i}>") for i in range(9)]
    edit_log = [(0, sequence, *edit) for sequence, edit in enumerate(hot_doc_edits)][
        ::-1
    ]
    edit_log += [
        (2, None, 0, 0, "a "),
        (2, 1, 0, 0, "b"),
        (2, 1, 0, 0, "b"),
        (None, 0, 0, 5, ""),
    ]
    result = collect_sorted_by_id(
        apply_edit_log(
            index_df,
            table(spark, EDIT_LOG_SCHEMA, edit_log),
            tokenizer,
            edits_per_pass=5,
        )
    )
    assert [row["text"] for row in result] == [
        apply_reference_edits(texts[0], hot_doc_edits),
        texts[1],
        "a bb",
    ]
    for row in result:
        assert_valid_count_tree(row, plain_ids)
        assert row["edits"] == ["mine"]
