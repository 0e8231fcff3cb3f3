"""Bounded-size sampling for model training. Results are always computed on the full dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows by hashing their values, independent of order and partitioning."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    # Pre-filter so that each task does not send `size` rows to the final top-k merge.
    fraction = min(1.0, (2 * size + 50) / max(df.count(), 1))
    candidates = df.filter(row_hash < int(fraction * _HASH_RANGE))
    return candidates.orderBy(row_hash, *df.columns).limit(size)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return the `text` and boolean `label` for a sample of up to `size` labelled ids.

    Null labels and ids are dropped. If an id has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), size
    )
    joined_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        joined_df.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def assign_fold_by_text(n_folds: int) -> Column:
    """Assign a fold in [0, `n_folds`) by text hash, so duplicates cannot leak across folds."""
    return F.pmod(F.xxhash64("text"), F.lit(n_folds))
