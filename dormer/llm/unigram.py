"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Each text is segmented into the pieces with the highest total log score. Candidates come from a
double-array trie, and the best path is found with the Viterbi algorithm, vectorised across all
words in a batch. The `sentencepiece` library is only used to read the model file and to apply its
normalisation rules, if any.
"""

import re
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dormer.llm.buffers import (
    Strings,
    WordCache,
    iter_bounded_slices,
    concat_lists_per_run,
    build_list_array,
    get_list_offsets,
    lengths_to_offsets,
    concat_ranges,
    is_code_point_start,
    get_utf8_buffers,
)
from dormer.llm.tasks import (
    apply_arrow_udf,
    build_struct_array,
    sanitize_text_column,
    expand_struct,
)
from dormer.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"

_PIECE_IDS_TYPE = pa.list_(pa.int32())
_VERIFIED_RESULT_TYPE = pa.struct(
    {"piece_ids": _PIECE_IDS_TYPE, "round_trip": pa.bool_()}
)

# As in SentencePiece: the unknown piece's decoded text, and its penalty below the minimum score.
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Used to detect normalisation: every standard rule set changes this text.
_NORMALIZATION_PROBE = "  Ａ\tﬁ É "

_LATTICE_BYTES = 256 << 10

# Few lattice segments (e.g. horizontal rules) are longer, so later steps aren't worth vectorising.
_VECTORIZED_STEPS = 256


class UnigramModel:
    """Unigram tokenizer using the pieces and scores from a SentencePiece model file.

    BPE model files store ranks instead of log probabilities. Their pieces are scored with Zipf's
    law, with probability proportional to 1 / rank. The resulting IDs are valid for that vocabulary,
    but differ from those that its BPE merges would produce.
    """

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        self._unknown = processor.unk_id()
        surfaces = [_decode_piece(processor, piece_id) for piece_id in ids]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        byte_ids = sorted(filter(processor.is_byte, ids), key=surfaces.__getitem__)
        self._byte_ids = np.array(byte_ids, np.int32)

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(list(ids)) for check in special_checks], axis=0)
        ).tolist()
        scores = _to_log_probabilities(np.array(processor.get_score(normal_ids)))
        self.scores = np.full(len(ids), scores.min() - _UNKNOWN_PENALTY)
        self.scores[normal_ids] = scores
        self._trie = DoubleArrayTrie(
            {surfaces[piece_id]: piece_id for piece_id in normal_ids}
        )
        self._cuts_at_spaces = not any(
            re.search(b"[^ ] ", surfaces[piece_id]) for piece_id in normal_ids
        )

        self._prefix = " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        unnormalized_probe = (self._prefix + _NORMALIZATION_PROBE).replace(
            " ", SPACE_MARKER
        )
        self._normalizer = (
            None
            if processor.normalize(_NORMALIZATION_PROBE) == unnormalized_probe
            else processor
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece IDs of each text's highest-scoring segmentation."""
        strings = get_utf8_buffers(self._normalized(texts.fill_null("")))
        is_space = strings.data == ord(" ")
        words, word_offsets = strings.cut(
            is_space & ~np.roll(is_space, 1) & self._cuts_at_spaces
        )
        return concat_lists_per_run(self._encode_words(words.to_arrow()), word_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece IDs to text."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, offsets = get_utf8_buffers(self._surfaces.take(valid_ids))
        byte_strings = (
            Strings(data, offsets[get_list_offsets(ids)]).to_arrow().to_pylist()
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in byte_strings
        ]
        return pa.array(texts, pa.string())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to match the vocabulary, using a space in place of `SPACE_MARKER`."""
        if self._normalizer is None:
            prefixed = pc.utf8_replace_slice(texts, 0, 0, self._prefix)
            return pc.if_else(pc.equal(texts, ""), texts, prefixed)
        normalized = map(self._normalizer.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARKER, " ") for text in normalized], pa.large_string()
        )

    @cached_property
    def _encode_words(self) -> WordCache:
        def encode(words: pa.Array) -> pa.Array:
            chunks = iter_bounded_slices(
                get_utf8_buffers(words).offsets, _LATTICE_BYTES
            )
            encoded = (
                self._segment(get_utf8_buffers(words[chunk])) for chunk in chunks
            )
            return pa.concat_arrays([pa.array([], _PIECE_IDS_TYPE), *encoded])

        return WordCache(encode, max_bytes=12 << 20)

    def _segment(self, words: Strings) -> pa.ListArray:
        starts, ends, pieces = _find_viterbi_path(
            self._lattice(words), self.scores, len(words.data)
        )
        is_unknown = pieces == self._unknown
        if len(self._byte_ids):
            counts = np.where(is_unknown, ends - starts, 1)
            starts = concat_ranges(starts, counts)
            pieces = np.repeat(pieces, counts)
            pieces = np.where(
                pieces == self._unknown, self._byte_ids[words.data[starts]], pieces
            )
        else:
            is_repeated_unknown = (
                is_unknown & np.roll(is_unknown, 1) & ~np.isin(starts, words.offsets)
            )
            starts = starts[~is_repeated_unknown]
            pieces = pieces[~is_repeated_unknown]
        return build_list_array(pieces, np.searchsorted(starts, words.offsets))

    def _lattice(self, words: Strings) -> np.ndarray:
        """Build (start, end, ID) edges for matching pieces and out-of-vocabulary characters."""
        starts = np.flatnonzero(is_code_point_start(words.data))
        character_end = np.zeros(len(words.data), np.int32)
        character_end[starts] = np.append(starts[1:], len(words.data))
        edges = np.hstack(list(self._trie.matches(words, starts)))
        character_end[edges[0][character_end[edges[0]] == edges[1]]] = 0
        unknown_starts = np.flatnonzero(character_end)
        unknown_edges = [
            unknown_starts,
            character_end[unknown_starts],
            np.full(len(unknown_starts), self._unknown),
        ]
        return np.hstack([edges, np.array(unknown_edges, np.int32)])

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encode_words"
        }


def encode_pieces(
    docs: DataFrame, model: UnigramModel, *, verify: bool = False, text: str = "text"
) -> DataFrame:
    """Encode each full text, adding `piece_ids` and their count, `n_pieces`.

    If `verify` is set, also decode the IDs and add `round_trip`, true if the text is reproduced.

    Null or empty texts produce no pieces. Out-of-vocabulary characters fall back to UTF-8 bytes, or
    to the unknown piece if the model has no byte pieces. Ties go to the segmentation with the
    longest final piece. Rows are encoded independently without a shuffle, preserving duplicates.
    """

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        return build_struct_array(
            _VERIFIED_RESULT_TYPE, ids, pc.equal(model.decode(ids), texts)
        )

    if verify:
        encoded_df = expand_struct(
            docs,
            apply_arrow_udf(
                sanitize_text_column(text), encode_and_verify, _VERIFIED_RESULT_TYPE
            ),
        )
    else:
        encoded_df = docs.withColumn(
            "piece_ids",
            apply_arrow_udf(sanitize_text_column(text), model.encode, _PIECE_IDS_TYPE),
        )
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


def decode_pieces(
    df: DataFrame, model: UnigramModel, *, ids: str = "piece_ids"
) -> DataFrame:
    """Add a `decoded` column, converting space markers to spaces and stripping the dummy prefix.

    Null or empty lists decode to an empty string. Control pieces are dropped, null or out-of-range
    IDs decode as the unknown piece, and invalid UTF-8 becomes U+FFFD. With byte fallback and no
    normalisation rules, the round trip is lossless, even for text containing the marker itself.
    """
    return df.withColumn(
        "decoded", apply_arrow_udf(F.col(ids), model.decode, pa.string(), 1 << 20)
    )


def _find_viterbi_path(edges: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
    """Return the ordered (start, end, piece) edges of the best path through a `size`-byte lattice.

    Every path visits the positions that no edge spans, so the segments between them are solved in
    parallel: step `i` extends the paths that have reached byte `i` of their segment.
    """
    coverage_deltas = np.bincount(edges[0] + 1, minlength=size + 1) - np.bincount(
        edges[1]
    )
    is_interior = np.cumsum(coverage_deltas) > 0
    positions = np.arange(size + 1)
    steps = (positions - np.maximum.accumulate(np.where(is_interior, 0, positions)))[
        edges[0]
    ]
    order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), stable=True)
    starts, ends, pieces = edges = edges.take(order, axis=1)

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    step_offsets = np.unique(
        lengths_to_offsets(np.bincount(steps)[:_VECTORIZED_STEPS])
    ).tolist()
    for low, high in pairwise(step_offsets):
        path_scores = scores[pieces[low:high]] + (
            best_scores[starts[low:high]] if low else 0.0
        )
        improved = np.flatnonzero(path_scores > best_scores[ends[low:high]])
        improved_ends = ends[low:high][improved]
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_scores[improved],
            low + improved,
        )

    # Memoryviews yield Python scalars, which are much faster than NumPy scalars in a loop.
    tail = slice(step_offsets[-1], None)
    best_scores_view = best_scores.data
    backpointers_view = backpointers.data
    tail_edges = starts[tail].data, ends[tail].data, scores[pieces[tail]].data
    for edge, start, end, score in zip(count(tail.start), *tail_edges):
        if (path_score := best_scores_view[start] + score) > best_scores_view[end]:
            best_scores_view[end], backpointers_view[end] = path_score, edge

    on_path = ~is_interior
    position = np.flatnonzero(on_path)[1:]
    while len(position):
        position = starts[backpointers[position]]
        position = position[is_interior[position]]
        on_path[position] = True
    return edges.take(backpointers[np.flatnonzero(on_path)[1:]], axis=1)


def _decode_piece(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return the decoded bytes for a piece ID."""
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert ranks (all-integer scores) to Zipf log probabilities; leave other scores as is."""
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, stable=True)))
    # Sums of float32 values are exact in float64, so tied paths compare exactly equal.
    return np.log(weights / weights.sum()).astype(np.float32).astype(np.float64)
