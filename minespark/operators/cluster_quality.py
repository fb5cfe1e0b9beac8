"""Clustering evaluation metrics for weighted one-dimensional points."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when


@dataclass(frozen=True)
class ClusterMetrics:
    sizes: list[int]
    wssse: float
    silhouette: float | None


def evaluate_clusters(assignments: DataFrame) -> ClusterMetrics:
    """Compute cluster sizes, within-cluster squared error and mean silhouette from (value, weight, cluster) rows.

    With squared distances, a point's mean distance to a cluster is its distance to the cluster's mean plus the
    cluster's variance, so the silhouette is exact without computing pairwise distances.
    """
    value = col("value")
    weight = col("weight")
    cluster = col("cluster")
    stats = sorted(
        assignments.groupBy(cluster)
        .agg(F.sum(weight), F.sum(weight * value) / F.sum(weight))
        .collect()
    )
    if not stats:
        return ClusterMetrics([], 0.0, None)
    cluster_ids, sizes, means = map(list, zip(*stats, strict=True))
    sq_dists = [(value - mean) ** 2 for mean in means]
    memberships = [cluster == cluster_id for cluster_id in cluster_ids]
    cluster_sse = assignments.agg(
        *(
            F.sum(when(is_member, weight * sq_dist))
            for is_member, sq_dist in zip(memberships, sq_dists, strict=True)
        )
    ).first()
    if len(stats) == 1:
        return ClusterMetrics(sizes, sum(cluster_sse), None)

    intra_dists, inter_dists = [], []
    for is_member, sq_dist, sse, size in zip(
        memberships, sq_dists, cluster_sse, sizes, strict=True
    ):
        total_sq_dist = sq_dist * size + sse
        intra_dists.append(when(is_member, try_divide(total_sq_dist, lit(size - 1))))
        inter_dists.append(when(~is_member, total_sq_dist / size))
    a = coalesce(*intra_dists)
    b = least(*inter_dists)
    score = coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))
    return ClusterMetrics(
        sizes,
        sum(cluster_sse),
        assignments.agg(F.sum(weight * score) / F.sum(weight)).first()[0],
    )
