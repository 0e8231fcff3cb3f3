"""Test token store round trips, ordering and random access by document ID."""

import hashlib
import shutil
import struct
import zlib
from itertools import accumulate

import pytest
import zstandard
from pyspark.errors import PythonException

from dormer.llm.queries import stored_tokens
from dormer.llm.token_store import read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

SHORT_TEXTS = [prose(seed, 30) for seed in range(600)]


def assert_index_matches_tokens(rows, id_lists):
    offsets = accumulate(map(len, id_lists), initial=0)
    assert [(row["start"], row["n_tokens"], row["ids_crc32"]) for row in rows] == [
        (offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for ids, offset in zip(id_lists, offsets)
    ]


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    docs_df = documents(spark, SHORT_TEXTS)
    return store_dir, write_tokens(
        docs_df, str(store_dir), tokenizer, end_id=0, shard_documents=100
    )


def test_round_trips_edge_cases_and_ids_above_uint16(
    spark, as_if_large, tokenizer, plain_ids, tmp_path
):
    input_rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id int, text string", input_rows[::-1]), "start", "packed"
    )
    write_tokens(
        docs_df, str(tmp_path / "s"), tokenizer, end_id=70_000, shard_documents=2
    )
    rows = (
        read_tokens(spark, str(tmp_path / "s")).toArrow().sort_by("start").to_pylist()
    )
    expected = [(doc_id, [*plain_ids(text), 70_000]) for doc_id, text in input_rows]
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == expected
    assert_index_matches_tokens(rows, [ids for _, ids in expected])


def test_shared_dictionary_improves_compression_of_short_documents(
    spark, store, plain_ids
):
    store_dir, manifest_df = store
    id_lists = [[*plain_ids(text), 0] for text in SHORT_TEXTS]
    assert_index_matches_tokens(
        rows := collect_sorted_by_id(read_tokens(spark, str(store_dir))), id_lists
    )
    bytes_without_dictionary = sum(
        len(zstandard.compress(struct.pack(f"<{len(ids)}H", *ids))) for ids in id_lists
    )
    assert sum(row["stored_bytes"] for row in rows) < 0.85 * bytes_without_dictionary
    digest = hashlib.sha256((store_dir / "dictionary.zstd").read_bytes()).hexdigest()
    assert set(collect_sorted_rows(manifest_df.select("dictionary_sha256"))) == {
        (digest,)
    }


def test_lookup_by_doc_id_skips_unrelated_shards(spark, store, plain_ids, tmp_path):
    store_copy = shutil.copytree(store[0], tmp_path / "copy")
    # Deliberately corrupt a shard that contains neither requested document.
    sorted(store_copy.glob("*.tokens"))[2].write_bytes(bytes(100))
    rows = collect_sorted_by_id(read_tokens(spark, str(store_copy), [599, 1, 4000]))
    assert [row["token_ids"][:-1] for row in rows] == [
        plain_ids(SHORT_TEXTS[doc_id]) for doc_id in (1, 599)
    ]
    assert rows[0]["start"] == len(plain_ids(SHORT_TEXTS[0])) + 1
    with pytest.raises(PythonException, match="not a complete shard"):
        read_tokens(spark, str(store_copy)).collect()


def test_read_raises_on_dictionary_mismatch(spark, store, tmp_path):
    store_copy = shutil.copytree(store[0], tmp_path / "copy")
    (store_copy / "dictionary.zstd").write_bytes(b"made up for the test")
    with pytest.raises(PythonException, match="another dictionary"):
        read_tokens(spark, str(store_copy), [0]).collect()


def test_empty_input_creates_empty_store(spark, tokenizer, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path / "s"), tokenizer, end_id=0
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path / "s")).isEmpty()


def test_sample_data_index_matches_reference(spark, data_dir, plain_ids):
    id_lists = [[*plain_ids(row["text"]), 0] for row in stored(data_dir, "documents")]
    assert_index_matches_tokens(
        collect_sorted_by_id(stored_tokens(spark, data_dir)), id_lists
    )
