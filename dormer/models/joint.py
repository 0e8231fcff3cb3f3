"""Jointly impute surface, rooms, bathrooms, year and price so that the values are consistent.

Within each property type, the five columns are modeled as multivariate normal after the transforms
below. Expectation-maximization (EM) imputes each missing value by regression on the row's observed
values, then refits the regressions on the completed rows, until convergence. An iteration is linear
in the rows that share a missingness pattern, so it only needs their Gram matrix. Spark computes
these in one scan, EM runs on them with the same result as on the rows, and a second scan applies
the final imputation.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormer import rules
from dormer.functions.constants import create_literal_df
from dormer.models.places import with_location_effect
from dormer.models.traits import with_features
from dormer.silver.dedup import drop_null_ids


class _ColumnTransform(NamedTuple):
    """Forward and inverse SQL transforms for a `column`.

    `there` maps the column to the model scale, and `back` maps an `estimate` to a valid value.
    """

    column: str
    there: str
    back: str


# Keyed by feature vector index; index 0 is the intercept. Price is expressed as the square meters
# it would buy locally, and clipped so that order-of-magnitude errors do not distort other columns.
_COLUMN_TRANSFORMS = {
    1: _ColumnTransform(
        "surface_m2",
        there="ln(surface_m2)",
        back="least(greatest(rint(exp({estimate})), min_surface), max_surface)",
    ),
    2: _ColumnTransform(
        "num_rooms",
        there="ln(num_rooms)",
        back="least(greatest(rint(exp({estimate})), num_bathrooms, 1), max_rooms)",
    ),
    3: _ColumnTransform(
        "num_bathrooms",
        there="sqrt(num_bathrooms)",
        back="least(rint(pow(greatest({estimate}, 1), 2)), floor(num_rooms))",
    ),
    4: _ColumnTransform(
        "year_built",
        there="(year_built - 2000) * 0.02D",
        back="least(rint(2000 + 50 * ({estimate})), this_year)",
    ),
    5: _ColumnTransform(
        "price",
        there="least(greatest(ln(price) - price_level, ln(min_surface) - 1), ln(max_surface) + 1)",
        back=f"greatest(rint(exp({{estimate}} + price_level)), {rules.MIN_PRICE})",
    ),
}
_VECTOR_SIZE = 1 + len(_COLUMN_TRANSFORMS)

# Typical log price per square meter. Locations with few observations are shrunk toward it.
_TYPICAL_LEVEL = 8

# Prior weight, in pseudo-observations, for shrinking per-type estimates toward the pooled ones.
_PRIOR_ROWS = 10

_TOLERANCE = 1e-8

# Iteration limit. Only a failed fit reaches it, which raises an error.
_MAX_LEAPS = 10_000

# Both axes are indexed by position in the feature vector.
type Matrix = np.ndarray


def impute_multivariate(bronze: DataFrame, year: int) -> DataFrame:
    """Impute the five modeled columns for every bronze row with a non-null ID.

    Returns the ID, property type, the five values and the imputed column names in `filled`. Values
    that are valid as of `year` are never changed, and a column with no valid values stays null.
    Raises ArithmeticError if the estimates do not converge.
    """
    rows = _with_vectors(bronze, year)
    grams_by_type = _compute_gram_matrices(rows)
    pooled = defaultdict(lambda: np.zeros((_VECTOR_SIZE, _VECTOR_SIZE)))
    for grams in grams_by_type.values():
        for null_mask, gram in grams.items():
            pooled[null_mask] += gram
    pooled_moments = _estimate_moments(pooled, prior=_observed_moments(pooled))

    fills = {}
    for type_code, grams in grams_by_type.items():
        moments = _estimate_moments(grams, prior=_PRIOR_ROWS * pooled_moments)
        fills |= {
            (type_code, null_mask): _build_imputation_matrix(moments, null_mask)
            for null_mask in grams
        }
    imputable_indices = [
        i
        for i in _COLUMN_TRANSFORMS
        if any(i in _observed_indices(null_mask) for null_mask in pooled)
    ]
    return _apply_imputation(drop_null_ids(rows), fills, imputable_indices)


def _with_vectors(bronze: DataFrame, year: int) -> DataFrame:
    """Add feature columns `x0` to `x5` (0 where missing) and the null bitmask `gaps`."""
    rows = with_features(bronze, year).selectExpr(
        "*",
        f"ln(price / surface_m2) - {_TYPICAL_LEVEL} AS surprise",
        f"{year:d} AS this_year",
    )
    rows = with_location_effect(rows, "surprise", [["country"], ["city"]], limit=3)
    features = (
        f"coalesce(nvl2({t.column}, {t.there}, NULL), 0) AS x{i}"
        for i, t in _COLUMN_TRANSFORMS.items()
    )
    null_mask = " | ".join(
        f"IF({t.column} IS NULL, {1 << i}, 0)" for i, t in _COLUMN_TRANSFORMS.items()
    )
    rows = rows.selectExpr("*", f"{_TYPICAL_LEVEL} + place_effect AS price_level")
    return rows.selectExpr("*", "1D AS x0", *features, f"{null_mask} AS gaps")


def _compute_gram_matrices(rows: DataFrame) -> dict[int, dict[int, Matrix]]:
    """Sum the outer products of the feature vectors per property type and null mask."""
    indices = list(combinations_with_replacement(range(_VECTOR_SIZE), 2))
    sums = rows.groupBy("type_code", "gaps").agg(
        *(F.expr(f"sum(x{i} * x{j})") for i, j in indices)
    )
    grams_by_type = defaultdict(dict)
    for type_code, null_mask, *values in sorted(sums.collect()):
        gram = grams_by_type[type_code][null_mask] = np.zeros(
            (_VECTOR_SIZE, _VECTOR_SIZE)
        )
        for (i, j), value in zip(indices, values):
            gram[i, j] = gram[j, i] = value
    return grams_by_type


def _observed_moments(grams: Mapping[int, Matrix]) -> Matrix:
    """Compute second moments from each column's observed values, assuming independent columns."""
    means = np.eye(_VECTOR_SIZE)[0]
    variances = 1 - np.eye(_VECTOR_SIZE)[0]
    for i in _COLUMN_TRANSFORMS:
        if observed := [
            gram
            for null_mask, gram in grams.items()
            if i in _observed_indices(null_mask)
        ]:
            total = sum(observed)
            means[i] = total[0, i] / total[0, 0]
            variances[i] = max(total[i, i] / total[0, 0] - means[i] ** 2, 1e-6)
    return np.outer(means, means) + np.diag(variances)


def _estimate_moments(grams: Mapping[int, Matrix], prior: Matrix) -> Matrix:
    """Estimate the complete-data second moments with EM.

    EM converges slowly when a column is mostly missing, so the estimate is extrapolated after
    every two iterations (Varadhan and Roland, "SQUAREM", 2008).
    """
    moments = prior / prior[0, 0]
    for _ in range(_MAX_LEAPS):
        updated = _update_moments(moments, grams, prior)
        delta = updated - moments
        if np.abs(delta).max() < _TOLERANCE:
            return updated
        next_moments = _update_moments(updated, grams, prior)
        curvature = next_moments - updated - delta
        step_size = np.linalg.norm(delta) / max(
            np.linalg.norm(curvature), _TOLERANCE**2
        )
        while step_size > 1:
            extrapolated = moments + 2 * step_size * delta + step_size**2 * curvature
            # Accept the step only if every variance stays above a quarter of its current value.
            if np.linalg.eigvalsh(extrapolated - moments / 4)[0] > 0:
                next_moments = extrapolated
                break
            step_size /= 2
        moments = _update_moments(next_moments, grams, prior)
    raise ArithmeticError("the joint estimates did not converge")


def _update_moments(
    moments: Matrix, grams: Mapping[int, Matrix], prior: Matrix
) -> Matrix:
    total = prior.copy()
    for null_mask, gram in grams.items():
        weights = _build_imputation_matrix(moments, null_mask)
        # Imputed values understate the variance, so add the residual covariance back.
        total += weights @ gram @ weights.T + gram[0, 0] * (
            moments - weights @ moments @ weights.T
        )
    return (total + total.T) / (2 * total[0, 0])


def _build_imputation_matrix(moments: Matrix, null_mask: int) -> Matrix:
    """Build the matrix that preserves observed values and regresses missing values on them."""
    observed = _observed_indices(null_mask)
    weights = np.zeros((_VECTOR_SIZE, _VECTOR_SIZE))
    observed_block = moments[observed][:, observed] + 1e-9 * np.eye(len(observed))
    weights[:, observed] = np.linalg.solve(observed_block, moments[observed]).T
    weights[observed] = np.eye(_VECTOR_SIZE)[observed]
    return weights


def _observed_indices(null_mask: int) -> list[int]:
    return [i for i in range(_VECTOR_SIZE) if not null_mask >> i & 1]


def _apply_imputation(
    rows: DataFrame, fills: Mapping[tuple[int, int], Matrix], indices: list[int]
) -> DataFrame:
    """Impute the features at `indices` in order, so the room count can cap the bathroom count."""
    names = (
        f"IF(gaps & {1 << i} != 0, '{_COLUMN_TRANSFORMS[i].column}', NULL)"
        for i in indices
    )
    rows = rows.join(
        F.broadcast(_build_weights_table(rows.sparkSession, fills)),
        ["type_code", "gaps"],
    )
    rows = rows.withColumn("filled", F.concat_ws(",", *map(F.expr, names)))
    for i in indices:
        column, _, inverse = _COLUMN_TRANSFORMS[i]
        estimate = " + ".join(f"w{i}{j} * x{j}" for j in range(_VECTOR_SIZE) if j != i)
        rows = rows.withColumn(
            column, F.coalesce(column, F.expr(inverse.format(estimate=estimate)))
        )
    value_cols = (transform.column for transform in _COLUMN_TRANSFORMS.values())
    return rows.selectExpr("listing_id", "property_type", *value_cols, "filled")


def _build_weights_table(
    spark: SparkSession, fills: Mapping[tuple[int, int], Matrix]
) -> DataFrame:
    """Flatten the imputation matrices to one row per type and null mask (a few hundred at most)."""
    indices = {
        f"w{i}{j}": (i, j)
        for i in _COLUMN_TRANSFORMS
        for j in range(_VECTOR_SIZE)
        if i != j
    }
    schema = ", ".join(
        ["type_code int", "gaps int", *(f"{name} double" for name in indices)]
    )
    records = (
        (*key, *map(weights.item, indices.values())) for key, weights in fills.items()
    )
    # No weight is null, but marking them non-nullable keeps generated code small enough to compile.
    return create_literal_df(spark, records, schema).fillna(dict.fromkeys(indices, 0))
