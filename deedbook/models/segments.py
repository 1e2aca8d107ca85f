"""Buyer segmentation based on numeric features rather than the stated buyer type.

K-means scans its input around twenty times, so sales are first aggregated into grid cells, each located at
the mean of its sales and weighted by their count. Most iterations run on these cells, whose number levels
off as the data grows. The resulting centroids only initialise the final iterations, which run on the
individual sales.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.sources.scratch import materialize

_FEATURE_EXPRS = (
    "ln(ticket_price_cr)",
    "ln(unit_size_sqft)",
    "double(amenity_score)",
    "connectivity_score",
)
# Cells per standard deviation near the mean. Cells widen in the tails, so that mistyped values occupy few of
# them. The next finer grid is used if the sales are concentrated in too few cells.
_GRID_RESOLUTIONS = (3, 3e3, 3e12)
_CELLS_PER_SEGMENT = 50
# Clustering stops when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 100
# Spark ignores weights when sampling initial centroids, and one initialised among outliers stays there.
# If a centroid ends up this many standard deviations from the mean, retry with new seeds and keep the best fit.
_OUTLIER_THRESHOLD = 3
_MAX_INITIALIZATIONS = 6


def buyer_segments(sales: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment`` column based on price, size, amenities and connectivity.

    Price and size are log-transformed, and all four features are standardised. Sales with a missing
    feature or a non-positive price or size get a null segment.
    """
    is_valid = F.expr(
        " AND ".join(f"abs({feature}) < double('inf')" for feature in _FEATURE_EXPRS)
    )
    features = _standardize_features(sales.filter(is_valid))
    if not features:
        return sales.withColumn("segment", F.when(is_valid, 0))

    cells = _aggregate_grid_cells(
        sales.filter(is_valid), features, at_least=segments * _CELLS_PER_SEGMENT
    )
    centroids = _refine_centroids(
        sales.filter(is_valid), features, _fit_centroids(cells, segments, seed)
    )
    return sales.withColumn(
        "segment", F.when(is_valid, _nearest_centroid(features, centroids))
    )


def _standardize_features(sales: DataFrame) -> list[str]:
    """Return SQL expressions that scale each non-constant feature to zero mean and unit variance."""
    stats_exprs = (
        f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
        for x in _FEATURE_EXPRS
    )
    return [
        f"(({feature} - {mean}D) / {stddev}D)"
        for feature, (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRS, sales.selectExpr(*stats_exprs).first()
        )
        if has_variance
    ]


def _aggregate_grid_cells(
    sales: DataFrame, features: list[str], at_least: int
) -> DataFrame:
    centroid = array_to_vector(
        F.array(*(F.avg(F.expr(feature)) for feature in features))
    )
    for resolution in _GRID_RESOLUTIONS:
        cell_keys = (
            F.expr(f"rint(asinh({feature}) * {resolution}D)") for feature in features
        )
        cells = sales.groupBy(*cell_keys).agg(
            centroid.alias("features"), F.count("*").alias("units")
        )
        cells = materialize(cells.select("features", "units"), "purchase-cells")
        if cells.count() >= at_least:
            break
    return cells


def _fit_centroids(cells: DataFrame, segments: int, seed: int) -> list[list[float]]:
    kmeans = KMeans(
        k=segments,
        initMode="random",
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        weightCol="units",
    )
    models = []
    for attempt in range(_MAX_INITIALIZATIONS):
        models.append(kmeans.setSeed(seed + attempt).fit(cells))
        if all(
            abs(centroid).max() < _OUTLIER_THRESHOLD
            for centroid in models[-1].clusterCenters()
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _refine_centroids(
    sales: DataFrame, features: list[str], centroids: list[list[float]]
) -> list[list[float]]:
    """Update each centroid to the mean of its assigned sales until convergence (Lloyd's algorithm)."""
    mean = F.array(*(F.avg(F.expr(feature)) for feature in features))
    for _ in range(_MAX_ITERATIONS):
        means = dict(
            sales.groupBy(_nearest_centroid(features, centroids)).agg(mean).collect()
        )
        prev_centroids, centroids = centroids, [
            means.get(i, centroid) for i, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, prev_centroids, centroids)) <= _CONVERGENCE_TOLERANCE:
            break
    return centroids


def _nearest_centroid(features: list[str], centroids: list[list[float]]) -> Column:
    distances = [
        F.struct(
            F.expr(_squared_distance(features, centroid)).alias("distance"),
            F.lit(i).alias("segment"),
        )
        for i, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["segment"]


def _squared_distance(features: list[str], centroid: list[float]) -> str:
    return " + ".join(
        f"pow({feature} - {coordinate}D, 2)"
        for feature, coordinate in zip(features, centroid)
    )
