"""Deterministic k-means with no empty clusters.

MLlib's k-means initialisation depends on how the data is partitioned, and it may return fewer
clusters than requested. Here, each iteration of Lloyd's algorithm is a single aggregation returning
up to k rows, and a missing cluster is seeded at the point farthest from its assigned centroid.
"""

import math

from pyspark.sql import DataFrame

from chandlery.functions.sql import alias_exprs


def _centroid_distances(vector: str, centroids: list[list[float]]) -> str:
    """Build SQL for an array of (``distance``, ``cluster``) structs, one per centroid."""

    def build_distance_sql(centroid: list[float]) -> str:
        literal = f"array({', '.join(f'{value!r}D' for value in centroid)})"
        squared_diffs = f"zip_with({vector}, {literal}, (x, c) -> (x - c) * (x - c))"
        return f"sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x))"

    structs = ", ".join(
        f"struct({build_distance_sql(centroid)} AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return f"array({structs})"


def kmeans(points: DataFrame, vector: str, k: int, tolerance: float) -> DataFrame:
    """Add each point's 0-based ``cluster`` ID and its ``distance`` to that cluster's centroid.

    Iterates until no other centroid can be closer to a point by more than ``tolerance``. Produces
    k clusters, or one per distinct point if there are fewer than k. ``points`` is scanned on
    every iteration, so it should be staged first.
    """
    num_unique, dim = points.selectExpr(
        f"count(DISTINCT {vector})", f"max(size({vector}))"
    ).first()
    centroids = [[0.0] * (dim or 1)]
    cluster_aggs = alias_exprs(
        mean=f"array({', '.join(f'avg({vector}[{axis}])' for axis in range(dim or 1))})",
        can_split=f"min({vector}) != max({vector})",
        farthest=f"max(struct(distance, {vector} AS point))",
    )
    while True:
        nearest = f"array_min({_centroid_distances(vector, centroids)})"
        assigned = points.selectExpr("*", f"inline(array({nearest}))")
        clusters = sorted(assigned.groupBy("cluster").agg(*cluster_aggs).collect())
        means = [cluster.mean for cluster in clusters]
        if len(means) < min(k, num_unique):
            means.append(
                max(cluster.farthest for cluster in clusters if cluster.can_split).point
            )
        elif all(
            2 * math.dist(new, old) <= tolerance for new, old in zip(means, centroids)
        ):
            distance_expr = f"{_centroid_distances(vector, means or centroids)}[cluster].distance AS distance"
            return assigned.selectExpr("* EXCEPT (distance)", distance_expr)
        centroids = means
