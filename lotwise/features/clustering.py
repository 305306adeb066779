"""K-means clustering of sale coordinates into micro-zones.

Spark ML clusters the exact distinct coordinates, weighted by sale count. It tests convergence by
centroid shift and has no cost-based criterion, so extra iterations run as aggregations until the
cost stops improving significantly. One is usually enough.

Spark ML compares every point with every centroid in each iteration. For large inputs it therefore
only initializes the centroids, and the same iterations then run over tiles of neighbouring points.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from lotwise.features.tiles import compute_centre_totals, tiled
from lotwise.features.zones import MAX_ZONES, Zones
from lotwise.functions.property import is_located
from lotwise.operators.spread import repartition_for_training
from lotwise.runtime.limits import max_task_rows
from lotwise.runtime.scratch import stage
from lotwise.runtime.session import run_concurrently
from lotwise.settings import ZoneSettings

log = logging.getLogger(__name__)

_MIN_SALES_PER_ZONE = 10
_MIN_ZONES = 50
_KMEANS_INIT_STEPS = (2, 8)
_COORDINATE_COLUMNS = ("latitude", "longitude")


def fit_zones(sales: DataFrame, settings: ZoneSettings = ZoneSettings()) -> Zones:
    """Cluster geolocated sales into zones. Warn and fit fewer zones if there are too few sales."""
    if not 2 <= settings.zones <= MAX_ZONES:
        raise ValueError(f"The number of zones must be between 2 and {MAX_ZONES}")
    spark = sales.sparkSession
    points = stage(
        sales.where(is_located())
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    n_points, n_sales = points.agg(count("*"), F.sum("weight")).first()
    k = choose_zone_count(n_sales or 0, settings.zones)
    if n_points <= k:
        return _build_zones(spark, sorted(points.drop("weight").collect()))

    repartitioned = repartition_for_training(points, _COORDINATE_COLUMNS, n_points)
    if n_points <= max_task_rows(spark):
        model = _fit_kmeans(repartitioned, k, settings)
        centroids = model.clusterCenters()
        iterations = model.summary.numIter
        collect_stats = partial(_collect_cluster_stats, repartitioned)
    else:
        initial_model, tiles = run_concurrently(
            spark,
            partial(_fit_kmeans, repartitioned, k, replace(settings, max_iterations=0)),
            partial(tiled, points, n_points),
        )
        centroids, iterations = _iterate_until_converged(
            np.array(initial_model.clusterCenters()), tiles, settings
        )
        collect_stats = partial(_collect_tiled_cluster_stats, tiles)
    zones = _build_zones(spark, centroids)
    for _ in range(settings.max_iterations - iterations):
        zones, cost_reduction, cost = _update_centres(zones, collect_stats)
        if cost_reduction <= settings.settled_gain * cost:
            break
    return zones


def choose_zone_count(n_sales: int, requested_zones: int) -> int:
    """Return the requested zone count, reduced if ``n_sales`` geolocated sales are too few."""
    supported_zones = max(_MIN_ZONES, n_sales // 100)
    if (
        n_sales >= _MIN_SALES_PER_ZONE * requested_zones
        or supported_zones >= requested_zones
    ):
        return requested_zones
    log.warning(
        "Only %d located sales: fitting %d zones, not %d",
        n_sales,
        supported_zones,
        requested_zones,
    )
    return supported_zones


def _build_zones(spark: SparkSession, centroids: list) -> Zones:
    return Zones(spark, np.arange(len(centroids)), centroids)


def _fit_kmeans(places: DataFrame, k: int, settings: ZoneSettings) -> KMeansModel:
    """Fit weighted k-means, retrying with more init steps if it yields fewer than k centroids.

    The retry is needed because a few distant outliers can use up an initialization step.
    """
    vectors = places.select(
        array_to_vector(array(*_COORDINATE_COLUMNS)).alias("features"), "weight"
    )
    kmeans = KMeans(
        k=k,
        seed=settings.seed,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        weightCol="weight",
        # Set the solver explicitly, or Spark ML runs an extra scan to measure sparsity.
        solver="row",
    )
    for init_steps in _KMEANS_INIT_STEPS:
        model = kmeans.setInitSteps(init_steps).fit(vectors)
        if len(model.clusterCenters()) == k:
            break
    return model


def _iterate_until_converged(
    centroids: np.ndarray, tiles: DataFrame, settings: ZoneSettings
) -> tuple[np.ndarray, int]:
    """Iterate to convergence or the iteration limit; return the centroids and iteration count."""
    centroids = centroids.copy()
    iterations = 0
    max_squared_shift = np.inf
    while (
        iterations < settings.max_iterations
        and max_squared_shift > settings.tolerance**2
    ):
        indices, _, _, means = compute_centre_totals(tiles, centroids)
        max_squared_shift = ((means - centroids[indices]) ** 2).sum(axis=1).max()
        centroids[indices] = means
        iterations += 1
    return centroids, iterations


def _collect_cluster_stats(places: DataFrame, zones: Zones) -> Sequence:
    return list(zip(*sorted(zones.members(places, col("weight")).collect())))


def _collect_tiled_cluster_stats(tiles: DataFrame, zones: Zones) -> Sequence:
    indices, *totals = compute_centre_totals(tiles, zones.centres)
    return zones.numbers[indices], *totals


def _update_centres(
    zones: Zones, collect_stats: Callable[[Zones], Sequence]
) -> tuple[Zones, float, float]:
    """Run one k-means update and return the new zones, the cost reduction and the previous cost."""
    zone_ids, sizes, costs, means = collect_stats(zones)
    updated = Zones(zones.spark, zone_ids, means)
    shifts = (
        updated.centres - zones.centres[np.searchsorted(zones.numbers, updated.numbers)]
    )
    return updated, np.dot(sizes, (shifts**2).sum(axis=1)), sum(costs)
