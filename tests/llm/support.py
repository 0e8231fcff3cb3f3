"""Synthetic text data and DataFrame helpers for the LLM tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormer.sources.exports import export_path
from tests.support import table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ön éa".split()
_STOP_WORDS = "the of and a to in is it".split()

# Characters that trigger edge cases in tokenizers and word splitters.
edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            *" \t\n\r\v\f\x00\x1c\x85\xa0aB1.'|#é漢😀",
            *map(chr, (0x2003, 0x3000, 0x180E, 0x2019)),
        ]
        + [" ", " ", "'s", "'ll", "the", " the", "ing", "<|endoftext|>"]
    ),
    max_size=40,
).map("".join)


def prose(seed: object, n_words: int = 80) -> str:
    """Generate synthetic sentences deterministically from a seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two words",
    "same text twice",
    "same text twice",
    "ÉCOLE\xa0Straße 漢字かな 😀\x00 nul\r\nline\vtab",
    "a" * 3000,
    "echo " * 3000,
    prose("long", 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns with the given names, using a type no operator outputs under those names."""
    return df.withColumns({name: F.array(F.lit("mine")) for name in column_names})


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from the corpus directory as dicts, sorted by the first column."""
    arrow_table = pq.read_table(export_path(data_dir, table_name))
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
