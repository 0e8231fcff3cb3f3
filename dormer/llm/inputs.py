"""Load the corpus tables and vocabulary files used by the built-in jobs.

documents       doc_id, text and any other columns
labels          doc_id, quality and toxic (0 or 1), for a subset of the documents
benchmark       item_id, text
pages           page_id, url, html
conversations   conv_id, turn, role, text
"""

import os

from pyspark.sql import DataFrame, SparkSession

from dormer.llm.byte_bpe import ByteBpe
from dormer.llm.unigram import UnigramModel
from dormer.operators.sizing import estimated_bytes
from dormer.sources.exports import export_path

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_MIN_BYTES_PER_TASK = 512 << 10


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(export_path(data_dir, table))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table that is too small to use every core; leave larger ones as is."""
    size_bytes = estimated_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def load_byte_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer from `folder`, which defaults to TOKENIZER_DIR."""
    return ByteBpe(_resolve_vocabulary_path(folder, "byte_bpe_50k.json"))


def load_sentencepiece_model(folder: str | None = None) -> UnigramModel:
    """Load the SentencePiece model from `folder`, which defaults to TOKENIZER_DIR."""
    return UnigramModel(_resolve_vocabulary_path(folder, "piece_bpe_32k.model"))


def _resolve_vocabulary_path(folder: str | None, filename: str) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)
