"""Compact row hashes for comparing rows without shuffling all of their columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of `columns` that match for equal rows, treating nulls as equal.

    Even with a trillion distinct rows, the probability of any collision on both is below 1e-14.
    """
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in columns)
    return [
        F.expr(f"xxhash64({salt}, {hash_inputs}) AS fingerprint_{salt}")
        for salt in (1, 2)
    ]
