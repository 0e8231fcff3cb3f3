"""Iterative removal of price-per-square-metre outliers by city (sigma clipping).

Each round removes rows whose log price is too many standard deviations from the mean of the city's
remaining rows. One Spark job per round would rescan the table a dozen times, and a large city would
not fit in one task. Rows are therefore pre-aggregated into very narrow bins, whose number depends
on a city's price range rather than its row count, and a task runs the rounds on those bins. This is
exact until a clipping bound falls inside a bin, at which point the city's rows are filtered to that
bound and rebinned.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormer.operators.lookup import lookup
from dormer.operators.sizing import materialize_unless_small
from dormer.operators.stacking import union_all
from dormer.sources.scratch import materialize

# Prevents rounding errors from removing a row that lies exactly on a clipping bound.
_EPSILON = 1e-9

# Compute moments on the `offset` of x within its bin to avoid loss of precision.
_MEAN_OFFSET = "sum(copies * offset) / sum(copies)"
_BIN_STATS = (
    "sum(copies)",
    f"bin + {_MEAN_OFFSET}",
    f"greatest(sum(copies * offset * offset) / sum(copies) - pow({_MEAN_OFFSET}, 2), 0)",
    "min(x)",
    "max(x)",
    "min(price)",
    "max(price)",
    "sum(copies * price)",
)

# When `settled` is false, `rounds` already includes the last round, but the city's rows still need
# to be filtered to [lowest_x, highest_x].
_CLIP_RESULT_SCHEMA = """
    kept bigint, rounds int, low double, high double, avg_price_per_m2 double,
    settled boolean, lowest_x double, highest_x double
"""


def sigma_clip_by_city(
    silver: DataFrame, num_stddevs: float = 3.0, bin_width: float = 2**-14
) -> DataFrame:
    """Sigma-clip each city's prices and return statistics on the remaining ones.

    The result includes the `kept` and `removed` row counts and the number of `rounds` that removed
    rows. `bin_width`, in log price, trades bins per city against passes and never affects the result.
    """
    if num_stddevs < 1:
        raise ValueError(
            "a limit below one deviation could remove all of a city's rows"
        )
    prices = silver.where("city IS NOT NULL AND price_per_m2 > 0").selectExpr(
        "city", "price_per_m2 AS price", "ln(price_per_m2) AS x", "1L AS copies"
    )
    remaining = prices.selectExpr(
        "*", "bigint(NULL) AS listings", "0 AS earlier_rounds"
    )
    converged = []
    while True:
        city_results = materialize(
            _run_clipping_pass(remaining, num_stddevs, bin_width)
        )
        converged.append(city_results.where("settled"))
        unconverged = city_results.where("NOT settled").selectExpr(
            "city", "listings", "rounds AS earlier_rounds", "lowest_x", "highest_x"
        )
        if unconverged.isEmpty():
            break
        remaining = lookup(
            prices, materialize_unless_small(unconverged), ["city"], "inner"
        )
        remaining = remaining.where("x BETWEEN lowest_x AND highest_x").drop(
            "lowest_x", "highest_x"
        )
        if len(converged) == 1:
            # Later passes read only the distinct prices of unconverged cities, avoiding a rescan.
            by_price = remaining.groupBy(*remaining.drop("copies").columns)
            remaining = materialize(by_price.agg(F.expr("sum(copies) AS copies")))
            prices = remaining.select(*prices.columns)
    return union_all(converged).selectExpr(
        "city",
        "kept",
        "listings - kept AS removed",
        "rounds",
        "low",
        "high",
        "avg_price_per_m2",
    )


def _run_clipping_pass(
    df: DataFrame, num_stddevs: float, bin_width: float
) -> DataFrame:
    """Return each city's `_CLIP_RESULT_SCHEMA` fields after all rounds its bins resolve exactly."""
    group_cols = ["city", "listings", "earlier_rounds"]
    binned = df.withColumn("bin", F.floor(F.col("x") / bin_width) * bin_width)
    by_bin = binned.selectExpr("*", "x - bin AS offset").groupBy(*group_cols, "bin")
    bin_stats = by_bin.agg(
        F.expr(f"array({', '.join(_BIN_STATS)}) AS figures"),
        F.expr("sum(copies) AS size"),
    )
    city_bins = bin_stats.groupBy(*group_cols).agg(
        F.expr("flatten(collect_list(figures)) AS bins"), F.expr("sum(size) AS size")
    )
    clipped = city_bins.withColumn(
        "outcome", _run_clipping_rounds("bins", num_stddevs)
    ).selectExpr(
        "city", "coalesce(listings, size) AS listings", "earlier_rounds", "outcome.*"
    )
    return clipped.withColumn("rounds", F.expr("earlier_rounds + rounds")).drop(
        "earlier_rounds"
    )


def _run_clipping_rounds(bins_col: str, num_stddevs: float) -> Column:
    """Run the clipping rounds in a pandas UDF, vectorized over all cities in an Arrow batch."""

    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_batch(city_bins: pd.Series) -> pd.DataFrame:
        bin_stats = np.concatenate(city_bins.to_numpy()).reshape(-1, len(_BIN_STATS))
        count, mean, variance, min_x, max_x, min_price, max_price, price_sum = (
            bin_stats.T
        )
        bins_per_city = city_bins.map(len).to_numpy() // len(_BIN_STATS)
        city_idx = np.repeat(np.arange(len(city_bins)), bins_per_city)
        city_offsets = bins_per_city.cumsum() - bins_per_city
        is_retained = np.ones(len(bin_stats), bool)
        rounds = np.zeros(len(city_bins), np.int32)

        def reduce_retained(
            values: np.ndarray, ufunc: np.ufunc = np.add, identity: float = 0
        ) -> np.ndarray:
            return ufunc.reduceat(np.where(is_retained, values, identity), city_offsets)

        while True:
            row_counts = reduce_retained(count)
            city_mean = reduce_retained(count * mean) / row_counts
            city_stddev = np.sqrt(
                reduce_retained(count * (variance + (mean - city_mean[city_idx]) ** 2))
                / row_counts
            )
            threshold = num_stddevs * city_stddev + _EPSILON
            lower_bound = (city_mean - threshold)[city_idx]
            upper_bound = (city_mean + threshold)[city_idx]
            in_bounds = (min_x >= lower_bound) & (max_x <= upper_bound)
            out_of_bounds = (max_x < lower_bound) | (min_x > upper_bound)
            needs_rebinning = reduce_retained(~in_bounds & ~out_of_bounds) > 0
            to_remove = is_retained & out_of_bounds & ~needs_rebinning[city_idx]
            if not to_remove.any():
                break
            rounds += reduce_retained(to_remove) > 0
            is_retained &= ~to_remove

        return pd.DataFrame(
            {
                "kept": row_counts.astype(np.int64),
                "rounds": rounds + needs_rebinning,
                "low": reduce_retained(min_price, np.minimum, np.inf),
                "high": reduce_retained(max_price, np.maximum),
                "avg_price_per_m2": reduce_retained(price_sum) / row_counts,
                "settled": ~needs_rebinning,
                "lowest_x": reduce_retained(
                    np.maximum(min_x, lower_bound), np.minimum, np.inf
                ),
                "highest_x": reduce_retained(
                    np.minimum(max_x, upper_bound), np.maximum, -np.inf
                ),
            }
        )

    return clip_batch(bins_col)
