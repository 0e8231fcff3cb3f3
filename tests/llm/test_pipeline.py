"""Test that each pipeline stage drops exactly the documents it targets, using synthetic texts."""

import pyarrow as pa

import corpus_pipeline
from dormer.llm.inputs import load_sentencepiece_model
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
ITEMS_SCHEMA = "item_id bigint, text string"


def write_corpus(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_documents_are_dropped_at_expected_stage(spark, tmp_path, monkeypatch):
    benchmark_item = prose("item", 30)
    long_text = prose("long", 30_000)
    texts_by_outcome = {
        "kept": [long_text, *map(prose, range(150))],
        "toxicity": [f"{prose(-i)} grobnik {prose(i, 5)}" for i in range(1, 40)],
        "quality_rules": [
            None,
            "",
            *(prose(f"junk {i}").replace(" ", "## ") for i in range(30)),
        ],
        "simhash_near_dedup": [prose(1), f"{long_text} with a new ending"],
        "benchmark_decontamination": [f"{prose('leak')} {benchmark_item}"],
    }
    outcomes = [outcome for outcome, texts in texts_by_outcome.items() for _ in texts]
    docs_df = documents(
        spark, [text for texts in texts_by_outcome.values() for text in texts]
    )
    docs_df = add_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 5")), "score", "kept", "row", "n_pieces"
    )
    label_rows = [
        (doc_id, int(outcome != "quality_rules"), int(outcome == "toxicity"))
        for doc_id, outcome in enumerate(outcomes)
    ]
    labels_df = table(spark, LABELS_SCHEMA, label_rows[::2])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, benchmark_item)])
    corpus_dir = write_corpus(
        tmp_path, documents=docs_df, labels=labels_df, benchmark=benchmark_df
    )

    dropped_before_stage = {}

    def instrument_stage(name, stage):
        def run_stage(spark, df, sf_dir):
            assert df.dtypes == docs_df.dtypes
            dropped_before_stage[name] = set(range(len(outcomes))) - {
                row.doc_id for row in df.collect()
            }
            return stage(spark, df, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*s) for s in corpus_pipeline.STAGES],
    )
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, corpus_dir))
    for stage_index, dropped_ids in enumerate(dropped_before_stage.values()):
        upstream_stages = list(dropped_before_stage)[:stage_index]
        assert dropped_ids == {
            doc_id
            for doc_id, outcome in enumerate(outcomes)
            if outcome in upstream_stages
        }
    decoded = load_sentencepiece_model().decode(
        pa.array([row["piece_ids"] for row in rows])
    )
    assert decoded.to_pylist() == texts_by_outcome["kept"]
    assert all(row["score"] == ["mine"] and row["n_pieces"] > 0 for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_tables = {
        "labels": table(spark, LABELS_SCHEMA, []),
        "benchmark": table(spark, ITEMS_SCHEMA, []),
    }
    corpus_dir = write_corpus(tmp_path, documents=documents(spark, []), **empty_tables)
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
