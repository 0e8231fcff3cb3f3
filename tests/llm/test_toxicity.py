"""Tests for compression-based toxicity scoring, using made-up insults."""

import zlib

import numpy as np
import pytest
import zstandard

from dormer.llm.queries import toxicity_scores
from dormer.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, table

INSULTS = ["grobnik", "smurgle", "twerbish", "quazzock"]


def train_toxicity_model(spark, toxic_passages, benign_passages=("",), **options):
    """Train a model on 300 texts, every third of which contains one of `toxic_passages`."""
    passages = [
        benign_passages if doc_id % 3 else toxic_passages for doc_id in range(300)
    ]
    texts = [
        f"{prose(n, 25)} {p[n % len(p)]} {prose(-n, 25)}"
        for n, p in enumerate(passages)
    ]
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(300)]
    labels = table(
        spark,
        "doc_id bigint, toxic int",
        [*label_rows, label_rows[0], (None, 1), (300, None)],
    )
    return train_toxicity(documents(spark, [*texts, None]), labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(spark, INSULTS, ["", "grobnikovite", "smurgleberry"])


def test_model_has_two_trained_dictionaries_and_monotonic_calibration(model):
    dictionaries = model.toxic_dictionary, model.ordinary_dictionary
    assert (
        len(
            {zstandard.ZstdCompressionDict(data).dict_id() for data in dictionaries}
            - {0}
        )
        == 2
    )
    for calibration in (model.by_saving, model.by_support):
        assert list(calibration.toxic_shares) == sorted(calibration.toxic_shares)


def test_detects_insult_at_end_of_long_text_and_ignores_lookalike(spark, model):
    texts = [f"{prose('x', 30_000)} GROBNIK!", prose("x", 30_000), "a smurgleberry pie"]
    toxic, clean, lookalike = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model)
    )
    assert (toxic["predicted"], toxic["worst_window"]) == (1, "grobnik")
    assert clean["predicted"] == lookalike["predicted"] == 0


def test_support_increases_with_distinct_insults_not_repetition_or_length(spark, model):
    suffixes = [
        "grobnik smurgle",
        "grobnik grobnik",
        "grobnik the",
        "grobnik" + " the" * 5000,
    ]
    texts = [f"the the {suffix}" for suffix in suffixes]
    distinct, repeated, single, long = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), model)
    )
    assert (
        distinct["support"] > repeated["support"] == single["support"] > long["support"]
    )
    assert distinct["score"] > single["score"] > long["score"] >= 0.3


def test_bigram_windows_learn_toxic_phrase_of_benign_words(spark):
    model = train_toxicity_model(
        spark, ["soggy turnip"], ["soggy socks", "fresh turnip"], window_words=2
    )
    scored = collect_sorted_by_id(
        score_toxicity(documents(spark, ["you soggy turnip", "turnip, soggy"]), model)
    )
    assert [row["predicted"] for row in scored] == [1, 0]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "quazzock"]), "score", "fields", "Saving"
    )
    *edge_cases, toxic = collect_sorted_by_id(scored := score_toxicity(docs, model))
    assert [(row["score"], row["worst_window"]) for row in edge_cases[:3]] == [
        (0, None)
    ] * 3
    assert (
        all(0 <= row["score"] < 0.3 for row in edge_cases)
        and 0.3 <= toxic["score"] <= 1
    )
    assert toxic["fields"] == ["mine"] and "Exchange" not in get_executed_plan(scored)
    assert (
        collect_sorted_by_id(drop_toxic(docs, model)) == collect_sorted_by_id(docs)[:-1]
    )
    assert collect_sorted_by_id(score_toxicity(documents(spark, []), model)) == []


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = train_toxicity(
        documents(spark, []), table(spark, "doc_id bigint, toxic int", [])
    )
    assert drop_toxic(documents(spark, ["grobnik", None]), model).count() == 2


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(toxicity_scores(spark, data_dir))
    }
    assert len(scores) == len(stored(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())

    held_out = [
        row for row in stored(data_dir, "labels") if scores[row["doc_id"]]["held_out"]
    ]
    outcomes = [(row["toxic"], scores[row["doc_id"]]["predicted"]) for row in held_out]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.8
        and true_pos / (true_pos + false_pos) > 0.85
    )

    y_score = np.array([scores[row["doc_id"]]["score"] for row in held_out])
    is_toxic = np.array([row["toxic"] for row in held_out], bool)
    assert np.greater.outer(y_score[is_toxic], y_score[~is_toxic]).mean() > 0.94
