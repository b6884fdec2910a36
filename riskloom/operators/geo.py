"""Geographic clusters of card holders' homes.

K-means on raw degrees (latitude, longitude) with Euclidean distance: MLlib's
distributed k-means run from several seeds, the lowest-cost run kept, then
Lloyd steps in Spark until every centroid is the mean of its points. Clusters
are numbered by centroid latitude, then longitude, so labels do not depend on
the seed path. Only the k centroids ever reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.session import materialize

# Degrees by which settled centroids may still move.
SETTLED = 1e-9
# Points per partition of the k-means input.
POINTS_PER_TASK = 200_000
CENTROID_COLUMNS = ("geo_cluster", "latitude", "longitude")


def home_points(users: DataFrame) -> DataFrame:
    """One point per user having both coordinates (NaN counts as missing)."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return users.where(ok).select("client_id", lat.alias("latitude"), lon.alias("longitude"))


def nearest_centroid(lat: Column, lon: Column, centroids: list[tuple[int, float, float]]) -> Column:
    """Struct ``(d2, geo_cluster, latitude, longitude)`` of the nearest centroid.

    Ties go to the lower cluster number. NULL when a coordinate is missing.
    """
    cands = [
        F.struct(
            ((lat - F.lit(cy)) * (lat - F.lit(cy)) + (lon - F.lit(cx)) * (lon - F.lit(cx))).alias("d2"),
            F.lit(int(k)).alias("geo_cluster"),
            F.lit(float(cy)).alias("latitude"),
            F.lit(float(cx)).alias("longitude"),
        )
        for k, cy, cx in centroids
    ]
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return F.when(ok, F.array_min(F.array(*cands)))


def _distance(centroids: list[tuple[int, float, float]]) -> F.Column:
    """Squared distance of a point to the nearest centroid."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.least(*[(lat - cy) ** 2 + (lon - cx) ** 2 for _, cy, cx in centroids], F.lit(float("inf")))


def _lloyd_refine(points: DataFrame, centroids: list[tuple[int, float, float]]) -> list[tuple[int, float, float]]:
    """Move centroids to the means of their points until none moves.

    Each step lowers the summed distance. The steps end when it no longer falls or
    the centroids move by less than ``SETTLED`` degrees, which is far more than
    rounding can move them, whatever order Spark adds up in. A cluster that lost
    all its points restarts at the point farthest from its centroid; with fewer
    places than clusters there is none, and it stays.
    """
    before = math.inf
    while True:
        near = nearest_centroid(F.col("latitude"), F.col("longitude"), centroids)
        means = (
            points.select(near.geo_cluster.alias("k"), near.d2.alias("d2"), "latitude", "longitude")
            .groupBy("k")
            .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"), F.sum("d2").alias("d2"))
            .collect()
        )
        by_k = {r["k"]: (r["lat"], r["lon"]) for r in means}
        empty = [k for k, _, _ in centroids if k not in by_k]
        if empty:
            far = points.distinct().where(_distance(centroids) > 0).orderBy(F.desc(_distance(centroids)), "latitude", "longitude").limit(len(empty)).collect()
            by_k |= {k: (r["latitude"], r["longitude"]) for k, r in zip(empty, far)}
        new = [(k, *by_k.get(k, (cy, cx))) for k, cy, cx in centroids]
        shift = max(abs(a[1] - b[1]) + abs(a[2] - b[2]) for a, b in zip(new, centroids))
        total = sum(r["d2"] for r in means)
        if shift < SETTLED or total >= before:
            return new
        centroids, before = new, total


def fit_geo_clusters(
    users: DataFrame, k: int = 10, restarts: int = 10, seed: int = 42, max_iter: int = 100, parallel_restarts: int = 10
) -> DataFrame:
    """Fit ``k`` centroids; returns ``(geo_cluster, latitude, longitude)``."""
    spark = users.sparkSession
    # Written once: every restart and step rereads these two columns only. Random
    # starts depend on the order of points, so they are laid out by value.
    points = materialize(home_points(users).select("latitude", "longitude"), "home-points")
    tasks = points.count() // POINTS_PER_TASK + 1
    points = points.repartition(tasks, "latitude", "longitude").sortWithinPartitions("latitude", "longitude")
    points = materialize(points, "sorted-home-points")
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(points)
    vec = vec.select("features").persist()

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(vec)
        return model.summary.trainingCost, i, model

    try:
        # Restarts are independent Spark jobs; run a few at a time.
        with ThreadPoolExecutor(max_workers=min(restarts, parallel_restarts)) as pool:
            fits = list(pool.map(fit, range(restarts)))
        best = min(fits, key=lambda t: (t[0], t[1]))
        raw = [(i, float(c[0]), float(c[1])) for i, c in enumerate(best[2].clusterCenters())]
    finally:
        vec.unpersist()
    refined = _lloyd_refine(points, raw)
    ordered = sorted(refined, key=lambda t: (t[1], t[2]))
    rows = [(i, lat, lon) for i, (_, lat, lon) in enumerate(ordered)]
    return spark.createDataFrame(rows, "geo_cluster int, latitude double, longitude double")


def assign_geo_clusters(users: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest centroid per user; NULL cluster without both coordinates.

    The centroid table has k rows, so it is inlined into the expression.
    """
    cents = [(r["geo_cluster"], r["latitude"], r["longitude"]) for r in centroids.orderBy("geo_cluster").collect()]
    near = nearest_centroid(F.col("latitude").cast("double"), F.col("longitude").cast("double"), cents)
    return users.select(
        "*",
        near.geo_cluster.alias("geo_cluster"),
        near.latitude.alias("centroid_latitude"),
        near.longitude.alias("centroid_longitude"),
    )
