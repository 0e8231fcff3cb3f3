"""Test the array helpers and word-level encoder against pure Python references."""

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dormer.llm.buffers import (
    ASCII_WHITESPACE,
    WordCache,
    is_byte_in,
    build_list_array,
    get_utf8_buffers,
)
from dormer.llm.byte_bpe import ByteBpe
from dormer.llm.sampling import sample_by_hash
from dormer.llm.tasks import apply_arrow_udf, iter_slices, sanitize_text_column
from dormer.llm.words import tokenize, build_shingles
from tests.llm.support import edge_case_text_strategy
from tests.support import get_executed_plan, collect_sorted_rows

batch_strategy = st.lists(st.none() | edge_case_text_strategy, max_size=6)


@given(batch_strategy, st.integers(1, 4))
@settings(deadline=None)
def test_words_and_shingles_do_not_cross_row_boundaries(texts, shingle_size):
    buffers = get_utf8_buffers(pa.array(["cut off", *texts], pa.string())[1:])
    words, word_offsets = buffers.words(~is_byte_in(buffers.data, ASCII_WHITESPACE))
    shingles = build_list_array(
        *build_shingles(words.to_arrow(), word_offsets, shingle_size)
    ).to_pylist()
    for text, actual in zip(texts, shingles, strict=True):
        expected_words = (text or "").encode().split()
        starts = range(
            max(len(expected_words) - shingle_size + 1, bool(expected_words))
        )
        assert actual == [
            b" ".join(expected_words[start : start + shingle_size]) for start in starts
        ]


def test_tokenize_lowercases_and_strips_unicode_punctuation():
    words, _ = tokenize(pa.array(["«L’ÉTÉ»—42, ok? 漢字。"]))
    assert words.cast(pa.string()).to_pylist() == ["l", "été", "42", "ok", "漢", "字"]


def test_word_cache_memoizes_and_stays_correct_after_eviction():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    words = pa.array([b"x" * (i % 50) for i in range(200)], pa.large_binary())
    for max_bytes, fits_in_cache in [(1 << 20, True), (300, False)]:
        cache_misses.clear()
        cache = WordCache(compute_lengths, max_bytes)
        assert cache(words) == cache(words) == pc.binary_length(words)
        assert (len(cache_misses) == 50) == fits_in_cache


def test_oversized_row_gets_its_own_slice():
    texts = pa.array(["ab", None, "cd", "x" * 9, "e"])
    assert list(iter_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@given(texts=batch_strategy)
@settings(deadline=None, max_examples=300)
def test_word_level_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    expected = [plain_ids(text) for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected
    word_lists = (tokenizer.split(text or "") for text in texts)
    assert [
        [token_id for word in words for token_id in plain_ids(word)]
        for words in word_lists
    ] == expected


def test_other_tokenizer_type_falls_back_to_full_text_encoding(vocabularies):
    path = str(vocabularies / "word_bpe_49k.json")
    text = "  Two  WORDS, and\nmore "
    word_tokenizer = ByteBpe(path)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert not word_tokenizer.cuts_at_spaces
    assert word_tokenizer.encode(pa.array([text, None])).to_pylist() == [expected, []]


def test_filtered_udf_is_evaluated_once_on_sanitized_text(spark):
    df = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'41FF'), (NULL) AS t(bytes)"
    )
    lowercase_df = df.select(
        apply_arrow_udf(sanitize_text_column("text"), pc.utf8_lower, pa.string()).alias(
            "lower"
        )
    )
    filtered_df = lowercase_df.filter(F.col("lower") != "other")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df) == [("",), ("a\N{REPLACEMENT CHARACTER}",)]


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_sorted_rows(sample_by_hash(spark.range(0, 5000, 1, n), 40))
        for n in (1, 7)
    )
    assert len(sample_a) == 40 and sample_a == sample_b
