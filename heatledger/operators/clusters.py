"""K-means clustering of devices by temperature profile.

Centroids are initialised from equal-sized buckets of devices sorted by temperature, which MLlib's
estimator does not support. This makes the result deterministic and never worse than the bucketing
alone. Iterations run on weighted distinct profiles, and only the k centroids reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from heatledger.functions.sql_text import named_columns
from heatledger.operators.ranks import DEVICE_KEY, histogram, percentile, with_ranks
from heatledger.operators.skew import UP_TO_THIS_ROW, over, with_slices
from heatledger.sources.workspace import materialize

PROFILE_PERCENTILES = {"p10": 10, "p50": 50, "p90": 90}

Centroids = tuple[tuple[float, ...], ...]

_PROFILE_SORT_COLUMNS = ["p50", "p10", "p90"]


def compute_temperature_profiles(points: DataFrame, min_points: int = 20) -> DataFrame:
    """Return the p10, p50 and p90 temperatures of each device with at least ``min_points`` points."""
    percentiles = {
        name: percentile("temperature", percent)
        for name, percent in PROFILE_PERCENTILES.items()
    }
    ranked = with_ranks(histogram(points, "temperature"), "temperature")
    return (
        ranked.filter(f"total >= {min_points}")
        .groupBy(*DEVICE_KEY)
        .agg(*named_columns(**percentiles))
    )


def cluster_devices(points: DataFrame, k: int = 4) -> DataFrame:
    """Return each device's profile and the ``cluster_id`` of its nearest converged centroid."""
    devices = materialize(compute_temperature_profiles(points), "profiles")
    weighted = devices.groupBy(*PROFILE_PERCENTILES).agg(
        *named_columns(weight="count(*)")
    )
    profiles = with_slices(weighted, [], _PROFILE_SORT_COLUMNS)
    centroids = _init_centroids(profiles, k)
    seen = set()
    if not centroids:
        return devices.withColumn("cluster_id", lit(0))
    while centroids not in seen:
        seen.add(centroids)
        centroids = _update_centroids(profiles, centroids, k)
    return _assign_clusters(devices, centroids).drop("distance")


def _init_centroids(profiles: DataFrame, k: int) -> Centroids:
    """Split the sorted devices into k near-equal buckets, larger first, and return their means."""
    slice_sizes = dict(sorted(profiles.groupBy("slice").sum("weight").collect()))
    if not slice_sizes:
        return ()
    slice_starts = zip(slice_sizes, accumulate(slice_sizes.values(), initial=0))
    slice_offset = f"map({', '.join(f'{slice_id}, {start}L' for slice_id, start in slice_starts)})[slice]"
    slice_window = over(["slice"], ", ".join(_PROFILE_SORT_COLUMNS), UP_TO_THIS_ROW)

    bucket_size, remainder = divmod(sum(slice_sizes.values()), k)
    boundaries = list(
        accumulate((bucket_size + (i < remainder) for i in range(k)), initial=0)
    )
    buckets = ", ".join(
        f"{i}, {boundaries[i]}L, {boundaries[i + 1]}L" for i in range(k)
    )
    assignments = (
        profiles.selectExpr(
            "*", f"{slice_offset} + sum(weight) {slice_window} AS last_rank"
        )
        .selectExpr("*", f"stack({k}, {buckets}) AS (cluster_id, low, high)")
        .withColumn(
            "weight", expr("least(last_rank, high) - greatest(last_rank - weight, low)")
        )
        .filter("weight > 0")
    )
    return tuple(map(_compute_centroid, _collect_cluster_totals(assignments)))


def _update_centroids(profiles: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Recompute centroids as cluster means. Reseed a missing centroid from the farthest profile."""
    farthest_expr = f"if(count(*) > 1, max(struct(distance, {', '.join(PROFILE_PERCENTILES)})), NULL)"
    clusters = _collect_cluster_totals(
        _assign_clusters(profiles, centroids), worst=farthest_expr
    )
    new_centroids = tuple(map(_compute_centroid, clusters))
    candidates = [cluster.worst for cluster in clusters if cluster.worst]
    if len(new_centroids) < k and candidates:
        return (*new_centroids, tuple(map(float, max(candidates)[1:])))
    return new_centroids


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and the squared ``distance`` to it."""
    distances = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(PROFILE_PERCENTILES, centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({d} AS distance, {i} AS cluster_id)" for i, d in enumerate(distances)
    )
    nearest = profiles.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS nearest"
    )
    return nearest.select(*profiles.columns, "nearest.*")


def _collect_cluster_totals(assignments: DataFrame, **extra_aggs: str) -> list[Row]:
    sums = {
        name: f"sum(CAST(weight AS DECIMAL(19, 0)) * {name})"
        for name in PROFILE_PERCENTILES
    }
    totals = assignments.groupBy("cluster_id").agg(
        *named_columns(weight="sum(weight)", **sums, **extra_aggs)
    )
    return sorted(totals.collect(), key=lambda cluster: cluster.cluster_id)


def _compute_centroid(cluster: Row) -> tuple[float, ...]:
    return tuple(int(cluster[name]) / cluster.weight for name in PROFILE_PERCENTILES)
