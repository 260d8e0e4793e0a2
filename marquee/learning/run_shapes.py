"""Cluster releases by the distribution of their takings over the first four weeks."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.learning.holdout import get_latest_run_weeks
from marquee.plans.workspace import materialize

SHARE_COLUMNS = {1: "share_1", 2: "share_2", 3: "share_3", 4: "share_4"}

# Maps each cluster key to its mean weekly shares.
Centroids = dict[int, list[float]]


class ClusteringResult(NamedTuple):
    """Each release with its shares and ``cluster_no``, and each cluster's mean shares and size.

    ``clusters`` also has a ``converged`` flag, which is false if the iteration limit was reached first.
    """

    releases: DataFrame
    clusters: DataFrame


def compute_run_shapes(docs: DataFrame) -> DataFrame:
    """Compute each week's share of the first four weeks' total, for releases with positive takings in all four."""
    run_week = F.col("n_weeks")
    takings = F.col("takings")
    weeks = get_latest_run_weeks(
        docs.filter(run_week.isin(*SHARE_COLUMNS)), "takings"
    ).filter(takings > 0)
    shares = (
        (F.sum(F.when(run_week == week, takings)) / F.sum(takings)).alias(name)
        for week, name in SHARE_COLUMNS.items()
    )
    return weeks.groupBy("release_id").agg(*shares).dropna()


def cluster_run_shapes(
    docs: DataFrame, n_clusters: int = 4, max_iter: int = 30, tolerance: float = 0.005
) -> ClusteringResult:
    """Run k-means on :func:`compute_run_shapes`, numbering the clusters from most to least front-loaded.

    Spark's k-means initialises from a sample that depends on partitioning. This implementation
    initialises from quantile buckets of the first-week share and sums exact decimals, so it is
    deterministic. Each iteration is one aggregation that returns ``n_clusters`` rows.
    """
    shapes = materialize(compute_run_shapes(docs))
    cluster_key = _quantile_bucket(shapes, n_clusters)
    centroids, converged = _compute_centroids(shapes, cluster_key), False
    for _ in range(max_iter if centroids else 0):
        cluster_key = _nearest_centroid(centroids)
        previous, centroids = centroids, _compute_centroids(shapes, cluster_key)
        if converged := all(
            math.dist(centroids[key], previous[key]) <= tolerance for key in centroids
        ):
            break
    sorted_keys = F.lit(sorted(centroids, key=centroids.get, reverse=True)).cast(
        "array<int>"
    )
    releases = shapes.withColumn(
        "cluster_no", F.array_position(sorted_keys, cluster_key).cast("int")
    )
    clusters = releases.groupBy("cluster_no").agg(
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS.values()),
        F.count("*").alias("n_releases"),
    )
    return ClusteringResult(
        releases, clusters.withColumn("converged", F.lit(converged))
    )


def _quantile_bucket(shapes: DataFrame, n_buckets: int) -> Column:
    """Return the quantile bucket of ``share_1``, with boundaries from a histogram of at most 1,000 bins."""
    bin_index = F.floor(F.col("share_1") * 1000)
    histogram = sorted(shapes.groupBy(bin_index).count().collect())
    total = sum(n for _, n in histogram)
    cumulative_count = 0
    bucket_starts = {}
    for value, n in histogram:
        bucket_starts.setdefault(
            (cumulative_count + n // 2) * n_buckets // total, value
        )
        cumulative_count += n
    return sum(
        ((bin_index >= start).cast("int") for start in bucket_starts.values()), F.lit(0)
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {share}D, 2)"
            for name, share in zip(SHARE_COLUMNS.values(), centroid)
        )

    candidates = (
        f"({build_distance_sql(centroid)} AS distance, {key} AS key)"
        for key, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).key")


def _compute_centroids(shapes: DataFrame, cluster_key: Column) -> Centroids:
    means = (
        F.expr(f"double(avg(CAST({name} AS DECIMAL(13, 12))))")
        for name in SHARE_COLUMNS.values()
    )
    return {
        key: shares
        for key, *shares in shapes.groupBy(cluster_key.alias("key"))
        .agg(*means)
        .collect()
    }
