"""Separate rows with unique keys from potential duplicates, shuffling only the keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormer.sources.scratch import materialize

# Duplicate keys are stored in a Bloom filter: each key sets a few bits in one 64-bit word.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 6

# Caps the broadcast size. A fuller filter gives more false positives, but never a false negative.
_MOST_WORDS = 1 << 20


def split_unique_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a guaranteed unique key and potential duplicates.

    The second DataFrame holds every row with a duplicate key, plus a few per cent of the unique
    rows (false positives). Both outputs re-evaluate `rows`, so it must be deterministic.
    """
    hash_sql = f"xxhash64(`{key}`)"
    counts_df = rows.groupBy(key).agg(F.expr("count(*) AS _rows"))
    duplicate_keys_df = materialize(counts_df.filter("_rows > 1").select(key))
    num_words = min(duplicate_keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.expr(
        f"pmod(shiftright({hash_sql}, {6 * _BITS_PER_KEY}), {num_words})"
    )
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = materialize(
        duplicate_keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )

    joined_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    maybe_duplicate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    unique_df = joined_df.filter(~maybe_duplicate)
    candidates_df = joined_df.filter(maybe_duplicate)
    return unique_df.drop(*bloom_df.columns), candidates_df.drop(*bloom_df.columns)
