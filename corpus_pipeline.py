"""Corpus pipeline from raw documents to token ids: three filters, deduplication and encoding.

Each stage takes the previous stage's output, plus the corpus directory for the labels and the
benchmark. The two learned filters train on that directory's labelled documents, so their
predictions do not depend on what earlier stages removed.

All stages process the full text and treat null text as empty. Empty input produces empty output.
The first four only filter rows and leave all columns unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from dormer.llm.decontamination import drop_contaminated
from dormer.llm.inputs import repartition_if_small, load_sentencepiece_model, read_table
from dormer.llm.quality import drop_low_quality, learn_quality_rules
from dormer.llm.simhash import drop_near_duplicates
from dormer.llm.toxicity import drop_toxic, train_toxicity
from dormer.llm.unigram import encode_pieces
from dormer.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Empty texts and duplicate rows are kept."""
    return drop_toxic(
        repartition_if_small(docs),
        train_toxicity(*_read_labelled_corpus(spark, sf_dir)),
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail a quality rule. Duplicate rows are kept."""
    rules = learn_quality_rules(*_read_labelled_corpus(spark, sf_dir))
    return drop_low_quality(repartition_if_small(docs), rules)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(repartition_if_small(docs), shingle_words=4, radius=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Empty texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `piece_ids` and `n_pieces`, overwriting those columns if they exist."""
    return encode_pieces(repartition_if_small(docs), load_sentencepiece_model()).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _read_labelled_corpus(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
