"""Cluster stations by climate with k-means.

A single k-means run often converges to a poor local optimum, so many seeded runs are trained together:
they share each pass over the stations, which collects only one row per run and cluster.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from millrace.operators.readings import celsius_to_fahrenheit, is_hot, is_plausible
from millrace.plans.weather.parsing import parse_readings
from millrace.sources.saved_table import SavedTable, read_table
from millrace.sources.scratch import materialize, create_scratch_folder

FEATURES = ["temp_mean", "humidity_mean", "hot_share"]
RESTARTS = 40
# A run has converged once an iteration reduces its cost by less than this fraction.
TOLERANCE = 0.002

# Maps each run ID to its centroids in scaled feature space.
CentroidsByRun = dict[int, list[list[float]]]


def build_station_features(readings: DataFrame, min_readings: int = 24) -> DataFrame:
    """Compute features for each station with at least ``min_readings`` plausible readings.

    Rounding removes floating-point noise caused by summation order, keeping reruns deterministic.
    """
    features = [
        celsius_to_fahrenheit(col("temperature")),
        col("humidity"),
        is_hot().cast("double"),
    ]
    stations = (
        readings.filter(is_plausible())
        .groupBy("station")
        .agg(
            count("*").alias("readings"),
            *(
                F.round(avg(feature), 10).alias(name)
                for feature, name in zip(features, FEATURES)
            ),
        )
    )
    return stations.filter(col("readings") >= min_readings).drop("readings")


def train(stations: DataFrame, model_path: str, k: int = 5) -> None:
    """Fit k-means and save the centroids in original feature units, with the scales used for distances."""
    stddevs = stations.agg(*(stddev_pop(name) for name in FEATURES)).first()
    # A constant feature does not affect distances, so any nonzero scale works.
    scales = [round(stddev or 0.0, 12) or 1.0 for stddev in stddevs]
    points = stations.select(_scaled_features(scales).alias("point"))
    centroids = sorted(
        np.multiply(centroid, scales).tolist()
        for centroid in _refine_centroids(points, _init_centroids(points, k))
    )
    model = stations.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(centroids).cast("array<array<double>>")).alias(
            "cluster_id", "centre"
        ),
        lit(scales).alias("scales"),
    )
    SavedTable(stations.sparkSession, model_path).replace(model)


def assign_clusters(stations: DataFrame, model_path: str) -> DataFrame:
    """Add the ``cluster_id`` of the nearest saved centroid. IDs are ordered by ascending mean temperature."""
    model = sorted(read_table(stations.sparkSession, model_path).collect())
    scales = model[0].scales if model else [1.0] * len(FEATURES)
    centroids = lit([np.divide(row.centre, scales).tolist() for row in model]).cast(
        "array<array<double>>"
    )
    return stations.withColumn(
        "cluster_id", _nearest_centroid(_scaled_features(scales), centroids)["group"]
    )


def _scaled_features(scales: list[float]) -> Column:
    return array(*(col(name) / scale for name, scale in zip(FEATURES, scales)))


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    """Return a struct of the squared distance to the nearest centroid (``cost``) and its index (``group``)."""

    def distance_struct(centroid: Column, cluster_id: Column) -> Column:
        cost = sum((point[axis] - centroid[axis]) ** 2 for axis in range(len(FEATURES)))
        return struct(cost.alias("cost"), cluster_id.alias("group"))

    return array_min(transform(centroids, distance_struct))


def _assign_points(points: DataFrame, runs: CentroidsByRun) -> DataFrame:
    """Assign each point to its nearest centroid in every run.

    Passing the centroids as a single literal keeps the generated code identical across passes.
    """
    runs_json = json.dumps(
        [{"run": run, "centres": centroids} for run, centroids in runs.items()]
    )
    exploded_runs = inline(
        from_json(
            lit(runs_json), "array<struct<run: int, centres: array<array<double>>>>"
        )
    )
    nearest = points.select("point", exploded_runs).withColumn(
        "nearest", _nearest_centroid(col("point"), col("centres"))
    )
    return nearest.select("run", "point", "nearest.*")


def _init_centroids(points: DataFrame, k: int) -> CentroidsByRun:
    """Initialise centroids with k-means++. Each pass samples one centroid per run, weighting points by cost."""
    runs = {run: [] for run in range(RESTARTS)}
    weight = coalesce("cost", lit(1.0))
    for cluster_id in range(k):
        uniform = (
            shiftrightunsigned(xxhash64("run", lit(cluster_id), "point"), 12) + 0.5
        ) / float(1 << 52)
        sampled = (
            _assign_points(points, runs)
            .filter(weight > 0)
            .groupBy("run")
            .agg(max_by("point", log(uniform) / weight))
        )
        for run, point in sampled.collect():
            runs[run].append(point)
    return {run: centroids for run, centroids in runs.items() if centroids}


def _refine_centroids(points: DataFrame, runs: CentroidsByRun) -> list[list[float]]:
    """Run Lloyd's algorithm and return the centroids of the lowest-cost run.

    Empty clusters are reinitialised at the point farthest from its centroid.
    """
    mean = array(
        *(F.round(avg(col("point")[axis]), 12) for axis in range(len(FEATURES)))
    ).alias("mean")
    agg_exprs = [
        mean,
        F.sum("cost").alias("cost"),
        F.max(struct("cost", "point")).alias("worst"),
    ]
    costs = dict.fromkeys(runs, math.inf)
    converged = []
    while runs:
        cluster_stats = sorted(
            _assign_points(points, runs)
            .groupBy("run", "group")
            .agg(*agg_exprs)
            .collect()
        )
        for run, centroids in list(runs.items()):
            clusters = [row for row in cluster_stats if row.run == run]
            cost = float(f"{sum(cluster.cost for cluster in clusters):.9g}")
            all_nonempty = len(clusters) == len(centroids)
            if cost == 0 or (all_nonempty and cost >= (1 - TOLERANCE) * costs[run]):
                converged.append((cost, run, runs.pop(run)))
                continue
            replacements = [max(cluster.worst for cluster in clusters).point] * (
                len(centroids) - len(clusters)
            )
            costs[run], runs[run] = (
                cost,
                [cluster.mean for cluster in clusters] + replacements,
            )
    return min(converged)[2] if converged else []


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to one of five climate clusters so that similar stations can be compared."""
    stations = materialize(build_station_features(parse_readings(spark, data_dir)))
    model_path = create_scratch_folder(spark, "climate")
    train(stations, model_path)
    return assign_clusters(stations, model_path)
