"""Cluster product days by their hourly distribution of trades."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.market import PRODUCT_DAY_KEY
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tape import read_trades
from tapeloom.workspace import checkpoint, new_run_folder

HOURS = 24

# Clustering has converged once at most this fraction of days is nearer to another cluster's mean.
MAX_MISASSIGNED_FRACTION = 0.005

# MLlib samples its initial centroids by row position, so partitioning and row order must be
# deterministic, regardless of the Spark cluster's size and the input layout.
PROFILES_PER_PARTITION = 200_000
SEED = 1


class _Clusters(NamedTuple):
    """The centroids used to assign days, and the means and sizes of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def intraday_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = 4,
    min_trades: int = 10,
) -> DataFrame:
    """Cluster product days by their share of trades in each hour of the day, using k-means.

    Clusters are numbered from 1 by descending size, and none is empty. Writes ``cluster_means``.
    """
    days = checkpoint(build_hourly_profiles(read_trades(spark, data_dir), min_trades))
    clustered = cluster_profiles(days, clusters)
    means = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("days"), _mean_profile().alias("mean")
    )
    write_table(means, new_run_folder(spark, out_dir), "cluster_means")
    return clustered


def build_hourly_profiles(trades: DataFrame, min_trades: int) -> DataFrame:
    """Build each product day's ``profile``: its share of trades in each hour from 0 to 23.

    Days with fewer than ``min_trades`` trades are dropped.
    """
    hourly_shares = (
        F.count_if(F.col("hour") == hour) / F.count("*") for hour in range(HOURS)
    )
    return (
        trades.withColumn("hour", F.hour("tick_time"))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.count("*").alias("trades"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("trades") >= min_trades)
    )


def cluster_profiles(days: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_no`` and the ``squared_distance`` of each ``profile`` to its cluster's mean."""
    profiles = days.groupBy("profile").count()
    distinct_count = profiles.count()
    if distinct_count == 0:
        return days.withColumns(
            {"cluster_no": F.lit(1), "squared_distance": F.lit(0.0)}
        )
    if distinct_count <= clusters or clusters == 1:
        centroids = [row.profile for row in profiles.orderBy("profile").take(clusters)]
    else:
        partitioned = profiles.repartition(
            1 + distinct_count // PROFILES_PER_PARTITION, "profile"
        )
        features = array_to_vector(F.col("profile"))
        train_df = partitioned.sortWithinPartitions("profile").withColumn(
            "features", features
        )
        centroids = (
            KMeans(k=clusters, seed=SEED, weightCol="count")
            .fit(train_df)
            .clusterCenters()
        )
    refined = _refine_clusters(days, np.array(centroids), min(clusters, distinct_count))
    cluster_numbers = 1 + np.argsort(np.argsort(-refined.sizes, kind="stable")).astype(
        np.int32
    )
    cluster_mean = _centroids_literal(refined.means)[F.col("nearest")]
    return days.withColumn("nearest", _nearest_centroid(refined.centres)).select(
        *days.columns,
        F.lit(cluster_numbers)[F.col("nearest")].alias("cluster_no"),
        _squared_distance(cluster_mean).alias("squared_distance"),
    )


def _refine_clusters(
    days: DataFrame, centroids: np.ndarray, num_clusters: int
) -> _Clusters:
    """Run further iterations of Lloyd's algorithm until all clusters are non-empty and stable.

    MLlib guarantees neither: it stops based on centroid movement, and can leave a cluster empty.
    """
    candidate = None
    while True:
        previous = _nearest_centroid(
            centroids if candidate is None else candidate.centres
        )
        groups = days.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest"
        )
        rows = groups.agg(
            _mean_profile(), F.count("*"), F.count_if(F.col("nearest") != previous)
        ).collect()
        _, means, sizes, reassigned = map(np.array, zip(*sorted(rows)))
        if (
            candidate is not None
            and reassigned.sum() <= MAX_MISASSIGNED_FRACTION * sizes.sum()
        ):
            return candidate
        if len(rows) == num_clusters:
            candidate = _Clusters(centroids, means, sizes)
            centroids = means
        else:
            farthest = days.orderBy(
                F.array_min(_centroid_distances(means)).desc(), "profile"
            ).first()
            candidate = None
            centroids = np.vstack([means, farthest.profile])


def _mean_profile() -> Column:
    return F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS)))


def _centroids_literal(centroids: np.ndarray) -> Column:
    return F.array(*map(F.lit, centroids))


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centroid_distances(centroids: np.ndarray) -> Column:
    return F.transform(_centroids_literal(centroids), _squared_distance)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = F.transform(
        _centroid_distances(centroids), lambda dist, i: F.struct(dist, i.alias("index"))
    )
    return F.array_min(distances)["index"]
