"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic ("ordinary") text. Each
window of a document is compressed with both, and its *saving* is the fraction of bytes saved by the
toxic dictionary relative to the non-toxic one. Calibration curves fitted on a holdout set map two
metrics to a probability: the saving of the worst (highest-saving) window, and its *support*, which
increases with a second high-saving window and decreases with window count to correct for chance
matches. A single window unique to toxic texts is enough to flag a document of any length.

Toxic documents are mostly non-toxic text, so dictionaries trained on whole documents are nearly
identical. Instead, the toxic dictionary is trained on the windows that explain the toxic labels,
and the non-toxic one on common windows and hard negatives (non-toxic windows similar to toxic ones).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.llm.buffers import (
    WordCache,
    build_list_array,
    get_list_offsets,
    offsets_to_run_ids,
)
from dormer.llm.sampling import sample_labelled_texts, assign_fold_by_text
from dormer.llm.tasks import (
    apply_arrow_udf,
    build_struct_array,
    sanitize_text_column,
    expand_struct,
)
from dormer.llm.words import tokenize, build_shingles
from dormer.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3

_METRIC_FIELDS = dict.fromkeys(["score", "saving", "support"], pa.float64())
_SCORE_RESULT_TYPE = pa.struct({**_METRIC_FIELDS, "worst_window": pa.string()})

# At this level and above, zstandard uses optimal parsing instead of taking the first match.
_COMPRESSION_LEVEL = 13

# Delimiters make full-window matches longer than partial ones, and short matches worth encoding.
_WINDOW_TEMPLATE = b"<{[(%b)]}>"

# Support terms: the second-worst window's weight, and the penalty per unit of log text length.
_SECOND_WORST_WEIGHT = 0.2
_LENGTH_ALLOWANCE = 0.04
_USUAL_WINDOWS = 150

# The worst window's weight in the score. Must exceed DEFAULT_THRESHOLD to flag a text on its own.
_WORST_WEIGHT = 0.4

_CALIBRATION_FOLDS = 5
_ATTRIBUTION_ITERATIONS = 6

# Limits on the data collected to the driver during training, regardless of sample size.
_MAX_WINDOW_LENGTH = 128
_MAX_WINDOWS = 100_000
_CANDIDATES_PER_TEXT = 256
_COMMON_WINDOWS = 5_000
_HARD_NEGATIVE_WINDOWS = 3_000
_DICTIONARY_BYTES = 256 << 10


@dataclass(frozen=True)
class Calibration:
    """Calibration curve mapping a metric's thresholds to the fraction of toxic documents."""

    thresholds: Sequence[float] = (0.0, 1.0)
    toxic_shares: Sequence[float] = (0.0, 1.0)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.interp(values, self.thresholds, self.toxic_shares)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic dictionaries, with calibration curves for saving and support.

    `fixed_bytes` is the overhead of headers and one match, incurred even by a window in the toxic
    dictionary. It is subtracted before comparing lengths so short windows can score as high as long.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    fixed_bytes: int
    window_words: int
    by_saving: Calibration = Calibration()
    by_support: Calibration = Calibration()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    window_words: int = 1,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the texts of up to `max_examples` IDs in `labels` (doc_id and a 0/1 column).

    A window is `window_words` consecutive words. Longer windows capture phrases but cost more, as
    they rarely repeat. Null labels are ignored. Without toxic examples, the model flags nothing.
    """
    examples_df = sample_labelled_texts(docs, labels, label, max_examples)
    examples_df = materialize(
        examples_df.withColumn("unseen", assign_fold_by_text(_CALIBRATION_FOLDS) == 0)
    )
    counts_df = materialize(_count_windows(examples_df, window_words))

    train_counts_df = counts_df.selectExpr(
        "window", "seen_toxic AS toxic", "seen_ordinary AS ordinary"
    )
    fold_params = _train_dictionaries(
        examples_df.filter("NOT unseen"), train_counts_df, window_words
    )
    holdout_df = score_toxicity(
        examples_df.filter("unseen"), ToxicityModel(*fold_params, window_words)
    )
    holdout_table = holdout_df.select("label", "saving", "support").dropna().toArrow()
    y_true, *metrics = (column.to_numpy() for column in holdout_table.columns)
    final_params = _train_dictionaries(examples_df, counts_df, window_words)
    return ToxicityModel(
        *final_params, window_words, *(_calibrate(m, y_true) for m in metrics)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score` (0 to 1), `worst_window`, its `saving` and `support`, and `predicted` columns.

    `predicted` is 1 if the score is at least `threshold`. All windows are scored, and ties go to
    the first. Null, empty or wordless texts get score 0 and a null window, saving and support. Rows
    are scored independently without a shuffle, so duplicates are preserved and get equal scores.
    """
    scored_df = expand_struct(docs, _build_score_column(text, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with the schema unchanged."""
    return docs.filter(_build_score_column(text, model)["score"] < threshold)


def _build_score_column(text_col: str, model: ToxicityModel) -> Column:
    return apply_arrow_udf(
        sanitize_text_column(text_col), _Scorer(model), _SCORE_RESULT_TYPE
    )


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        windows = _extract_windows(texts, model.window_words)
        worst_window, saving, second_saving = _find_two_worst_windows(
            windows, self._cached_savings(windows.flatten())
        )
        n_windows = np.diff(get_list_offsets(windows))
        length_penalty = _LENGTH_ALLOWANCE * np.log((n_windows + 1) / _USUAL_WINDOWS)
        support = (
            (1 - _SECOND_WORST_WEIGHT) * saving
            + _SECOND_WORST_WEIGHT * second_saving
            - length_penalty
        )

        probability = _WORST_WEIGHT * model.by_saving(saving)
        probability += (1 - _WORST_WEIGHT) * model.by_support(support)
        # The calibrations are step functions; a small sigmoid term preserves ranking within a step.
        is_empty = n_windows == 0
        score = np.where(
            is_empty, 0, 0.99 * probability + 0.01 / (1 + np.exp(-support))
        )
        metrics = (pa.array(metric, mask=is_empty) for metric in (saving, support))
        return build_struct_array(
            _SCORE_RESULT_TYPE, score, *metrics, worst_window.cast(pa.string())
        )

    @cached_property
    def _cached_savings(self) -> WordCache:
        toxic_compressor = _create_compressor(self._model.toxic_dictionary)
        nontoxic_compressor = _create_compressor(self._model.ordinary_dictionary)

        def compute_savings(windows: pa.Array) -> pa.Array:
            delimited = _add_window_delimiters(windows)
            lengths = np.stack(
                [
                    _lengths(toxic_compressor, delimited),
                    _lengths(nontoxic_compressor, delimited),
                ]
            )
            net_lengths = np.maximum(lengths - self._model.fixed_bytes, 0)
            return pa.array(
                (net_lengths[1] - net_lengths[0]) / net_lengths.max(axis=0, initial=1)
            )

        return WordCache(compute_savings, max_bytes=12 << 20)


def _find_two_worst_windows(
    windows: pa.ListArray, savings: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each text's worst window and its top two distinct windows' savings (0 if absent)."""
    flat_windows = windows.flatten()
    row_ids = offsets_to_run_ids(get_list_offsets(windows))
    remaining_savings = savings.to_numpy(zero_copy_only=False, writable=True)
    max_saving, second_saving = top_savings = np.full((2, len(windows)), -np.inf)
    np.maximum.at(max_saving, row_ids, remaining_savings)

    tied_indices = np.flatnonzero(remaining_savings == max_saving[row_ids])
    worst_indices = np.full(len(windows), len(flat_windows))
    np.minimum.at(worst_indices, row_ids[tied_indices], tied_indices)
    matches_worst = pc.equal(
        flat_windows.take(tied_indices),
        flat_windows.take(worst_indices[row_ids[tied_indices]]),
    )
    remaining_savings[tied_indices[matches_worst.to_numpy(zero_copy_only=False)]] = (
        -np.inf
    )
    np.maximum.at(second_saving, row_ids, remaining_savings)
    return flat_windows.take(
        pa.array(worst_indices, mask=np.isinf(max_saving))
    ), *np.nan_to_num(top_savings, neginf=0)


def _extract_windows(texts: pa.Array, window_words: int) -> pa.ListArray:
    return build_list_array(*build_shingles(*tokenize(texts), window_words))


def _add_window_delimiters(windows: pa.Array) -> list[bytes]:
    return [
        _WINDOW_TEMPLATE % window for window in windows.to_numpy(zero_copy_only=False)
    ]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_dict_id=False,
        write_content_size=False,
    )


def _lengths(
    compressor: zstandard.ZstdCompressor, windows: Sequence[bytes]
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _count_windows(examples_df: DataFrame, window_words: int) -> DataFrame:
    """Compute each window's document frequency per class, with and without the holdout set."""
    extract = partial(_extract_windows, window_words=window_words)
    windows = apply_arrow_udf(
        sanitize_text_column("text"), extract, pa.list_(pa.binary())
    ).cast("array<string>")
    exploded_df = examples_df.select(
        "label", "unseen", F.explode(F.array_distinct(windows)).alias("window")
    )
    filtered_df = exploded_df.filter(F.octet_length("window") <= _MAX_WINDOW_LENGTH)
    return filtered_df.groupBy(F.col("window").cast("binary").alias("window")).agg(
        F.expr("count_if(label) AS toxic"),
        F.expr("count_if(NOT label) AS ordinary"),
        F.expr("count_if(label AND NOT unseen) AS seen_toxic"),
        F.expr("count_if(NOT label AND NOT unseen) AS seen_ordinary"),
    )


def _train_dictionaries(
    examples_df: DataFrame, counts_df: DataFrame, window_words: int
) -> tuple[bytes, bytes, int]:
    def collect_most_frequent(condition: str, count_col: str) -> pa.Table:
        ranked_df = counts_df.filter(condition).orderBy(
            F.desc(count_col), F.xxhash64("window")
        )
        return ranked_df.limit(_MAX_WINDOWS).toArrow()

    candidates = collect_most_frequent("toxic >= 2 AND toxic > ordinary", "toxic")
    occurrences = _find_candidate_occurrences(
        examples_df.filter("label"), candidates["window"], window_words
    )
    is_toxic = _attribute_toxic_labels(
        occurrences, *(candidates[name].to_numpy() for name in ("toxic", "ordinary"))
    )
    if not is_toxic.any():
        return b"", b"", 0
    toxic_windows = _add_window_delimiters(candidates["window"].filter(is_toxic))
    toxic_dictionary = _train_dictionary(toxic_windows)
    fixed_bytes = int(
        np.quantile(
            _lengths(_create_compressor(toxic_dictionary), toxic_windows),
            0.9,
            method="higher",
        )
    )

    nontoxic_windows = _add_window_delimiters(
        collect_most_frequent("ordinary > toxic", "ordinary")["window"]
    )
    distance = (
        _lengths(_create_compressor(toxic_dictionary), nontoxic_windows) - fixed_bytes
    ) / list(map(len, nontoxic_windows))
    hard_negatives = [
        nontoxic_windows[i]
        for i in np.argsort(distance, stable=True)[:_HARD_NEGATIVE_WINDOWS]
    ]
    return (
        toxic_dictionary,
        _train_dictionary(hard_negatives + nontoxic_windows[:_COMMON_WINDOWS]),
        fixed_bytes,
    )


def _find_candidate_occurrences(
    examples_df: DataFrame, candidates: pa.ChunkedArray, window_words: int
) -> pa.ListArray:
    """Return, for each example, the indices of the most frequent candidate windows it contains."""

    def find_candidate_indices(texts: pa.Array) -> pa.ListArray:
        windows = _extract_windows(texts, window_words)
        indices = pc.index_in(windows.flatten(), candidates.cast(pa.large_binary()))
        return build_list_array(indices, get_list_offsets(windows))

    indices = apply_arrow_udf(
        sanitize_text_column("text"), find_candidate_indices, pa.list_(pa.int32())
    )
    top_indices = F.slice(
        F.sort_array(F.array_compact(F.array_distinct(indices))),
        1,
        _CANDIDATES_PER_TEXT,
    )
    return examples_df.select(top_indices).toArrow().column(0).combine_chunks()


def _attribute_toxic_labels(
    occurrences: pa.ListArray, toxic_counts: np.ndarray, nontoxic_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidates that explain the toxic labels rather than merely co-occur.

    On each iteration, every toxic example distributes one unit of attribution across its candidates
    in proportion to their current attribution per occurrence. For a heavily duplicated toxic text,
    this shifts attribution from its non-toxic words to the word shared with other toxic texts.
    """
    example_ids = offsets_to_run_ids(get_list_offsets(occurrences))
    candidate_ids = occurrences.flatten().to_numpy()
    # Weight non-toxic occurrences 4x, and add a pseudocount of 2 to penalise rare windows.
    smoothed_counts = toxic_counts + 4 * nontoxic_counts + 2
    attribution = toxic_counts
    for _ in range(_ATTRIBUTION_ITERATIONS):
        weights = (attribution / smoothed_counts)[candidate_ids]
        normalized_weights = weights / (
            np.bincount(example_ids, weights)[example_ids] + 0.01
        )
        attribution = np.bincount(candidate_ids, normalized_weights, len(toxic_counts))
    return (attribution > 0.4) & (attribution / smoothed_counts > 0.08)


def _train_dictionary(samples: Sequence[bytes]) -> bytes:
    """Train a dictionary as a single segment so that no sample is split."""
    if not samples:
        return b""
    segment_size = min(sum(map(len, samples)) + 64, _DICTIONARY_BYTES)
    # Repeat the samples, because the zstandard trainer fails if there are too few.
    repeated_samples = list(samples) * max(2, 200 // len(samples))
    dictionary = zstandard.train_dictionary(
        segment_size + 512,
        repeated_samples,
        k=segment_size,
        d=8,
        level=_COMPRESSION_LEVEL,
        split_point=1.0,
    )
    return dictionary.as_bytes()


def _calibrate(values: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression from metric values to the fraction of toxic documents."""
    # Add one pseudo-observation per class to keep the curve sensible with few or no examples.
    thresholds, bin_ids = np.unique(np.append(values, [0.6, 1.0]), return_inverse=True)
    toxic_counts = np.bincount(bin_ids, np.append(labels, [0, 1]))
    total_counts = np.bincount(bin_ids)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [toxic_counts, total_counts, np.ones(len(total_counts))]
    ):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    toxic_counts, total_counts, pool_sizes = np.transpose(pools)
    return Calibration(
        thresholds.tolist(),
        np.repeat(toxic_counts / total_counts, pool_sizes.astype(int)).tolist(),
    )
