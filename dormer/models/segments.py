"""Market segmentation using k-means over price level, size and age.

Centroids are initialised from many cheap trials on a coarse grid that aggregates all rows. Lloyd's
algorithm then converges on the full dataset in two or three scans instead of dozens.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURES = {
    "level": "ln(price_per_m2)",
    "size": "ln(surface_m2)",
    "age": "property_age",
}
_MAX_AGE = 200

# Cells are a third of a standard deviation wide, clipped at four deviations: at most 25 ** 3 cells.
_CELLS_PER_STDDEV = 3
_MAX_CELL_INDEX = 12

_NUM_TRIALS = 12

# Clustering has converged when a centroid update reassigns at most this fraction of rows.
_CONVERGENCE_THRESHOLD = 0.01

type Points = np.ndarray


def assign_segments(silver: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return the listings with valid features, each assigned a `segment` from 1 to `num_segments`.

    Identical listings share a segment. No segment is empty if there are enough distinct listings.
    """
    columns = ["listing_id", "price_per_m2", "surface_m2", "property_age"]
    is_valid = (
        f"price_per_m2 > 0 AND surface_m2 > 0 AND property_age BETWEEN 0 AND {_MAX_AGE}"
    )
    features_df = _standardise_features(silver.selectExpr(*columns).filter(is_valid))
    centroids = _refine_centroids(
        features_df, _init_centroids(features_df, num_segments), num_segments
    )
    return features_df.select(*columns, _nearest_centroid(centroids).alias("segment"))


def _standardise_features(df: DataFrame) -> DataFrame:
    """Add feature columns scaled to zero mean and unit variance. Constant features become 0."""
    moments_df = df.selectExpr(
        *(f"struct(avg({v}), stddev_pop({v}))" for v in _FEATURES.values())
    )
    scaled_exprs = (
        f"({expr} - {mean}D) / {stddev}D AS {name}" if stddev else f"0D AS {name}"
        for (name, expr), (mean, stddev) in zip(_FEATURES.items(), moments_df.first())
    )
    return df.selectExpr("*", *scaled_exprs)


def _init_centroids(df: DataFrame, num_segments: int) -> Points:
    """Return the best centroids from several weighted k-means runs on the grid, sorted by price."""
    indices = (f"floor({feature} * {_CELLS_PER_STDDEV})" for feature in _FEATURES)
    cell_exprs = (
        f"least(greatest({index}, -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX})"
        for index in indices
    )
    grid_df = df.groupBy(*map(F.expr, cell_exprs)).agg(
        F.count("*"), *map(F.avg, _FEATURES)
    )
    summary = np.array(sorted(grid_df.collect()), dtype=float).reshape(
        -1, 2 * len(_FEATURES) + 1
    )
    weights = summary[:, len(_FEATURES)]
    cells = summary[:, -len(_FEATURES) :]
    if len(cells) <= num_segments:
        return cells if len(cells) else np.zeros((1, len(_FEATURES)))

    rng = np.random.default_rng(0)
    trials = (
        _weighted_kmeans(cells, weights, num_segments, rng) for _ in range(_NUM_TRIALS)
    )
    _, centroids = min(trials, key=lambda trial: trial[0])
    return centroids[centroids[:, 0].argsort()]


def _weighted_kmeans(
    cells: Points, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, Points]:
    """Run weighted k-means with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: Points) -> np.ndarray:
        return sum(
            (centroids[:, [axis]] - cells[:, axis]) ** 2
            for axis in range(len(_FEATURES))
        )

    centroids, seed_weights = cells[:0], weights
    for _ in range(num_segments):
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * squared_distances(centroids).min(axis=0)

    cost = np.inf
    while True:
        distances = squared_distances(centroids)
        prev_cost = cost
        cost = weights @ distances.min(axis=0)
        if cost >= prev_cost * (1 - 1e-6):
            return cost, centroids
        member_weights = weights * (
            distances.argmin(axis=0) == np.arange(len(centroids))[:, None]
        )
        member_weights = member_weights[member_weights.any(axis=1)]
        centroids = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)


def _refine_centroids(df: DataFrame, centroids: Points, num_segments: int) -> Points:
    """Run Lloyd's algorithm until an iteration confirms that the centroids have converged."""
    prev_centroids = None
    while True:
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids) != F.col("segment")
        )
        by_segment = df.withColumn("segment", _nearest_centroid(centroids)).groupBy(
            "segment"
        )
        stats_df = by_segment.agg(
            F.count("*"), F.count_if(is_reassigned), *map(F.avg, _FEATURES)
        )
        summary = np.array(sorted(stats_df.collect()), dtype=float)
        if not summary.size:
            return centroids
        sizes = summary[:, 1]
        reassigned_counts = summary[:, 2]
        means = summary[:, 3:]
        active_centroids = centroids[summary[:, 0].astype(int) - 1]

        if len(active_centroids) < num_segments:
            # Reseed an empty cluster with the point farthest from the active centroids.
            if (new_centroid := _farthest_point(df, active_centroids)) is None:
                return active_centroids
            prev_centroids = None
            centroids = np.vstack([active_centroids, new_centroid])
        elif reassigned_counts.sum() <= _CONVERGENCE_THRESHOLD * sizes.sum():
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means


def _farthest_point(df: DataFrame, centroids: Points) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if every point is a centroid."""
    distances_df = df.selectExpr(
        f"array_min({_squared_distances_sql(centroids)}) AS distance", *_FEATURES
    )
    distance, *point = distances_df.agg(F.max(F.struct("*"))).first()[0]
    return point if distance > 0 else None


def _nearest_centroid(centroids: Points) -> Column:
    distances_sql = _squared_distances_sql(centroids)
    return F.expr(f"int(array_position({distances_sql}, array_min({distances_sql})))")


def _squared_distances_sql(centroids: Points) -> str:
    distance_exprs = (
        " + ".join(
            f"({feature} - {coord}D) * ({feature} - {coord}D)"
            for feature, coord in zip(_FEATURES, centroid)
        )
        for centroid in centroids.tolist()
    )
    return f"array({', '.join(distance_exprs)})"
