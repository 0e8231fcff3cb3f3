"""Queries that run each operator on a full table in a corpus directory with production settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormer.defaults import RUN_TIME
from dormer.llm import chat, quality, token_store, toxicity, unigram, warc
from dormer.llm.decontamination import flag_contaminated
from dormer.llm.inputs import (
    load_byte_tokenizer,
    repartition_if_small,
    load_sentencepiece_model,
    read_table,
)
from dormer.llm.licenses import scan_licenses
from dormer.llm.simhash import group_near_duplicates
from dormer.sources.scratch import scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(repartition_if_small(docs), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "saving",
        "worst_window",
    )


def rotated_dialogues(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render conversations from each participant's perspective, with character and token masks."""
    dialogues = chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return chat.with_token_masks(dialogues, load_byte_tokenizer(tokenizer_dir))


def sentence_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that it round-trips exactly."""
    model = load_sentencepiece_model(tokenizer_dir)
    encoded_df = unigram.encode_pieces(
        _read_documents(spark, data_dir), model, verify=True
    )
    return encoded_df.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the best match and all matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(get(matches, 0).coverage, 0) AS coverage",
        "get(matches, 0).item_id AS item_id",
        "matches",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, with a baseline count of three common license phrases."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrases = F.expr("filter(detections, found -> found.kind = 'phrase')")
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"),
        format_labels(phrases["label"]).alias("base_labels"),
        format_labels(F.concat(phrases["label"], "licenses")).alias("labels"),
        F.col("confidence").alias("score"),
        format_labels(F.col("licenses")).alias("standing_labels"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    captured_at: datetime = RUN_TIME,
) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the captures."""
    output_dir = output or scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir, captured_at)
    return warc.list_captures(warc.read_warc(spark, output_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and the learned rule rejecting it, if any."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality.evaluate_quality(repartition_if_small(docs), rules)
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back without the token ids."""
    output_dir = output or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, output_dir, load_byte_tokenizer(tokenizer_dir), end_id=end_id
    )
    return token_store.read_tokens(spark, output_dir).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
