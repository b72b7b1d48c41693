"""Cluster videos into content types by running k-means on their rating profiles.

MLlib's k-means uses a random initialisation that depends on the partitioning. This implementation
initialises the centroids by grouping on unexpectedness level, so the clusters are deterministic and
at least as compact as that grouping.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelgauge.errors import ReelgaugeError
from reelgauge.rubric import LEVELS, RATING_COLUMNS, UNEXPECTEDNESS
from reelgauge.scratch import materialize
from reelgauge.session import ship_package
from reelgauge.sources.inputs import create_small_dataframe

_MEMBERS_SCHEMA = "video_id long, cluster_id long, distance double"
_CENTROIDS_SCHEMA = f"cluster_id long, n_videos long, {', '.join(f'{rating} double' for rating in RATING_COLUMNS)}"


class Clustering(NamedTuple):
    """K-means output: each video's cluster assignment and distance to its centroid, plus the centroids."""

    members: DataFrame
    centres: DataFrame


def rating_profiles(results: DataFrame) -> DataFrame:
    """Average each rating per video, ignoring out-of-range values. Videos missing any rating are dropped."""
    mean_exprs = (
        f"avg(IF({r} BETWEEN {LEVELS[0]} AND {LEVELS[-1]}, {r}, NULL)) AS {r}"
        for r in RATING_COLUMNS
    )
    return results.groupBy("video_id").agg(*map(F.expr, mean_exprs)).dropna()


def _to_rating_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[rating].to_numpy() for rating in RATING_COLUMNS])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _get_centroids(clusters: list[Row]) -> np.ndarray:
    # Round away floating-point differences caused by the order in which partial sums are merged.
    return np.round([cluster.mean for cluster in clusters], 10)


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Assign points to centroids and return each non-empty cluster's size, mean, farthest point and reassigned count."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_rating_matrix(batch)
            distances = _squared_distances(points, centroids)
            labels = distances.argmin(axis=1)
            is_reassigned = labels != _squared_distances(points, prev_centroids).argmin(
                axis=1
            )
            batch_stats = []
            for cluster in np.unique(labels):
                members = points[labels == cluster]
                member_distances = distances[labels == cluster, cluster]
                batch_stats.append(
                    {
                        "cluster": cluster,
                        "n": len(members),
                        "n_moved": is_reassigned[labels == cluster].sum(),
                        "total": members.sum(axis=0),
                        "reach": member_distances.max(),
                        "outlier": max(
                            members[member_distances == member_distances.max()].tolist()
                        ),
                    }
                )
            yield pa.RecordBatch.from_pylist(batch_stats)

    partial_stats = profiles.select(*RATING_COLUMNS).mapInArrow(
        aggregate_batches,
        "cluster long, n long, n_moved long, total array<double>, reach double, outlier array<double>",
    )
    clusters = partial_stats.groupBy("cluster").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n_moved) AS n_moved"),
        F.expr(
            f"array({', '.join(f'sum(total[{i}]) / sum(n)' for i in range(len(RATING_COLUMNS)))}) AS mean"
        ),
        F.expr("max(struct(reach, outlier)) AS farthest"),
    )
    return sorted(clusters.collect())


def _run_kmeans(
    profiles: DataFrame, k: int, tolerance: float, max_steps: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm until another centroid update would reassign at most a ``tolerance`` fraction of videos."""
    level_means = profiles.groupBy(
        F.expr(f"least(floor({UNEXPECTEDNESS} + 0.5), {k}) AS level")
    ).agg(
        F.expr(
            f"array({', '.join(f'avg({rating})' for rating in RATING_COLUMNS)}) AS mean"
        )
    )
    centroids = prev_centroids = _get_centroids(sorted(level_means.collect()))
    valid_clusters = None
    for _ in range(max_steps):
        clusters = _assign_clusters(profiles, centroids, prev_centroids)
        if not clusters:
            return centroids, []
        if valid_clusters and sum(c.n_moved for c in clusters) <= tolerance * sum(
            c.n for c in clusters
        ):
            return prev_centroids, valid_clusters
        max_sq_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        needs_new_centroid = len(clusters) < k and max_sq_distance > 1e-16
        valid_clusters = (
            clusters
            if len(clusters) == len(centroids) and not needs_new_centroid
            else None
        )
        prev_centroids = centroids
        centroids = _get_centroids(clusters)
        if needs_new_centroid:
            centroids = np.vstack([centroids, farthest_point])
    raise ReelgaugeError(f"clusters did not settle in {max_steps} steps")


def content_clusters(
    profiles: DataFrame, k: int = 6, tolerance: float = 0.015, max_steps: int = 200
) -> Clustering:
    """Group rating profiles into ``k`` non-empty clusters, or fewer if there are fewer distinct profiles."""
    spark = profiles.sparkSession
    ship_package(spark)
    profiles = materialize(profiles)
    centroids, clusters = _run_kmeans(profiles, k, tolerance, max_steps)
    means = _get_centroids(clusters)

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_rating_matrix(batch)
            labels = _squared_distances(points, centroids).argmin(axis=1)
            distances = np.linalg.norm(points - means[labels], axis=1)
            yield pa.record_batch(
                [batch["video_id"], labels + 1, distances],
                ["video_id", "cluster_id", "distance"],
            )

    centroid_rows = [
        (cluster.cluster + 1, cluster.n, *mean)
        for cluster, mean in zip(clusters, means)
    ]
    return Clustering(
        profiles.mapInArrow(assign_labels, _MEMBERS_SCHEMA),
        create_small_dataframe(spark, centroid_rows, _CENTROIDS_SCHEMA),
    )
