"""Test exact quality statistics and recovery of known rules. Low-quality texts are synthetic."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dormer.llm.decision_list import Condition, DecisionList, Rule, learn_decision_list
from dormer.llm.inputs import read_table
from dormer.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from dormer.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

UPPERCASE_DECISION_LIST = DecisionList(
    (Rule((Condition("capital_share", True, 0.5),)),)
)


def compute_reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(word == next_word for word, next_word in pairwise(words)),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_statistics_match_reference(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        expected = {
            name: value
            for name, value in compute_reference_statistics(text).items()
            if name in row
        }
        assert {name: row[name] for name in expected} == expected


def test_handles_edge_cases_and_base_rule_thresholds(spark):
    nine_words = "a b c d e f g h i "
    filler_words = [f"w{i}" for i in range(42)]
    boundary_cases = [
        filler_words[:19],
        filler_words[:20],
        [nine_words, nine_words, *filler_words],
        [nine_words, nine_words, *filler_words[1:]],
    ]
    other_texts = ["x\n\n \nx\nx \nx\r\n#|", nine_words, nine_words, prose(1).upper()]
    texts = [*EDGE_CASE_TEXTS, *other_texts, *map(" ".join, boundary_cases)]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "n_words", "kept", "statistics", "capital_share"
    )
    rows = collect_sorted_by_id(evaluate_quality(docs_df, UPPERCASE_DECISION_LIST))
    assert_statistics_match_reference(rows, texts)
    assert [row["kept"] for row in rows[-5:]] == [False, False, True, True, False]
    assert rows[-5]["rejected_by"] == "capital_share > 0.5"
    expected_rows = [
        input_row
        for input_row, row in zip(collect_sorted_by_id(docs_df), rows)
        if row["kept"]
    ]
    assert (
        collect_sorted_by_id(drop_low_quality(docs_df, UPPERCASE_DECISION_LIST))
        == expected_rows
    )


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = features.eval("(a > 0.7 and b <= 0.4) or c > 0.9").to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    model = learn_decision_list(
        features[:4000], noisy_labels[:4000], np.arange(4000) % 3 == 0
    )
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules
    ]
    assert sorted(rule_features[:2], key=len) == [{"c"}, {"a", "b"}]
    predictions = np.any([rule.holds(features[4000:]) for rule in model.rules], axis=0)
    assert np.mean(predictions == true_labels[4000:]) > 0.99


def test_column_and_sql_expressions_return_first_matching_rule(spark):
    compound_rule = Rule((Condition("a", True, 1.0), Condition("b", False, 2.0)))
    rules = DecisionList((compound_rule, Rule((Condition("a", True, 0.0),))))
    df = table(
        spark, "a double, b double", [(2.0, 2.0), (2.0, 3.0), (0.0, 0.0), (None, 0.0)]
    )
    rows = collect_sorted_rows(
        df.select("a", "b", rules.first_match(df), F.expr(rules.sql()))
    )
    expected = [None, "a > 1.0 AND b <= 2.0", "a > 0.0", None]
    assert [row[2] for row in rows] == [row[3] for row in rows] == expected


def test_applies_only_base_rules_when_a_label_class_is_missing(spark):
    docs_df = documents(spark, [prose(1), prose(2), None])
    for label_rows in ([], [(0, 1), (1, None), (2, 0), (None, 0)]):
        rules = learn_quality_rules(
            docs_df, table(spark, "doc_id bigint, quality int", label_rows)
        )
        assert rules == DecisionList()
    assert drop_low_quality(docs_df, rules).count() == 2
    assert evaluate_quality(documents(spark, []), rules).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 3 != 0"))
    holdout_df = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), rules
    )
    assert holdout_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.95


def test_sample_data_statistics_match_reference(spark, data_dir):
    texts = [row["text"] for row in stored(data_dir, "documents")]
    rows = collect_sorted_by_id(quality_verdicts(spark, data_dir))
    assert_statistics_match_reference(rows, texts)
    assert not any(row["kept"] and row["base_failed"] for row in rows)
