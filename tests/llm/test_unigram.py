"""Test the trie against dictionary lookups and Viterbi encoding against SentencePiece."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dormer.llm.buffers import get_utf8_buffers
from dormer.llm.inputs import load_sentencepiece_model
from dormer.llm.queries import sentence_pieces
from dormer.llm.trie import DoubleArrayTrie
from dormer.llm.unigram import SPACE_MARKER, UnigramModel, decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    stored,
    edge_case_text_strategy,
    add_conflicting_columns,
)
from tests.support import table

key_strategy = st.lists(
    st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=5
).map(bytes)


@pytest.fixture(scope="module")
def model():
    return load_sentencepiece_model()


@given(
    st.sets(key_strategy, max_size=40), st.lists(key_strategy, min_size=1, max_size=5)
)
@settings(deadline=None)
def test_trie_matches_every_key_at_every_offset(keys, texts):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    buffers = get_utf8_buffers(pa.array(texts))
    matches = np.hstack(
        list(DoubleArrayTrie(key_to_id).matches(buffers, np.arange(len(buffers.data))))
    )
    assert sorted(matches.T.tolist()) == [
        [offset + start, offset + end, key_to_id[text[start:end]]]
        for text, offset in zip(texts, buffers.offsets)
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
        if text[start:end] in key_to_id
    ]


@pytest.mark.parametrize("byte_fallback, tidy_spaces", [(True, False), (False, True)])
def test_token_ids_match_sentencepiece(
    vocabularies, tmp_path, byte_fallback, tidy_spaces
):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto.FromString(
        (vocabularies / "piece_bpe_32k.model").read_bytes()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.remove_extra_whitespaces = tidy_spaces
    # Use synthetic scores in steps of 1/256 so SentencePiece's float32 sums are exact.
    rng = random.Random(0)
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randint(512, 3072) / 256
        elif piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    unigram = UnigramModel(str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    texts = [
        *map(prose, range(50)),
        *EDGE_CASE_TEXTS[1:-2],
        "  two   spaces ",
        "ᚠᚢ x 🦩🦩\n\n",
    ]
    texts += ["=" * length for length in (255, 256, 257, 258, 1000)] + [
        "ha" * 700 + " -" * 300
    ]
    ids = unigram.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert unigram.decode(ids).to_pylist() == [
        reference.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


@given(texts=st.lists(edge_case_text_strategy | st.text(), max_size=5))
@settings(deadline=None)
def test_encode_decode_round_trip_is_lossless(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_ranks_convert_to_log_probabilities_that_favor_whole_words(model):
    assert np.exp(model.scores).sum() == pytest.approx(1, abs=1e-3)
    assert len(model.encode(pa.array(["the international community"]))[0]) == 3


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"a literal {SPACE_MARKER} marker"]
    docs = add_conflicting_columns(
        documents(spark, texts), "piece_ids", "n_pieces", "decoded"
    )
    rows = collect_sorted_by_id(decode_pieces(encode_pieces(docs, model), model))
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert [row["n_pieces"] for row in rows[:2]] == [0, 0]
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 2], [None], [99_999], [3 + 0xFF]]
    df = table(spark, "doc_id int, piece_ids array<int>", enumerate(id_lists))
    decoded = [row["decoded"] for row in collect_sorted_by_id(decode_pieces(df, model))]
    assert decoded == ["", "", "", "⁇ ", "⁇ ", "\N{REPLACEMENT CHARACTER}"]


def test_all_sample_documents_round_trip(spark, data_dir):
    rows = collect_sorted_by_id(sentence_pieces(spark, data_dir))
    assert [row["round_trip"] for row in rows] == [True] * len(
        stored(data_dir, "documents")
    )
