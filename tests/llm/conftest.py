"""Tokenizer fixtures and a Spark session tuned for many small Python tasks."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dormer.llm.byte_bpe import ByteBpe
from dormer.llm.inputs import load_byte_tokenizer
from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with settings(spark, low_parallelism_conf):
        yield spark


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return load_byte_tokenizer()


@pytest.fixture(scope="session")
def plain_ids(vocabularies: Path):
    """Return a reference encoder that maps a full text to token IDs in one `tokenizers` call."""
    reference_tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
