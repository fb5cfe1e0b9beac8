"""Bisecting k-means: divisive hierarchical clustering by repeated 2-means.

In one dimension, the best 2-means split lies between two adjacent values, and cumulative sums give the error of
every candidate split at once. Each split is therefore optimal, takes a single aggregation and needs no random
initialization. In higher dimensions, a split is the best of several 2-means runs. Unlike Spark ML's bisecting
k-means, this also returns the full tree.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from minespark.operators.kmeans import Centres, Points, fit_kmeans
from minespark.operators.ranking import running_totals
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

_TREE = "node int, is_leaf boolean, size bigint, least double, greatest double, centre array<double>, sse double"


@dataclass(frozen=True)
class _Range:
    """A half-open range ``(after, up_to]`` of the sorted points, with each bound given as a cumulative (count, sum)."""

    after: tuple[int, float]
    up_to: tuple[int, float]

    @property
    def centre(self) -> float:
        return (self.up_to[1] - self.after[1]) / (self.up_to[0] - self.after[0])

    def holds(self) -> Column:
        return col("count").between(self.after[0] + 1, self.up_to[0])

    def best_cut(self) -> Column:
        """Aggregate to the (gain, count, sum) of the split that most reduces the squared error, or null if none."""
        count, total = col("count"), col("sum")
        left_size = (count - self.after[0]).cast("double")
        right_size = (self.up_to[0] - count).cast("double")
        mean_diff = try_divide(self.up_to[1] - total, right_size) - try_divide(
            total - self.after[1], left_size
        )
        gain = (
            left_size
            * right_size
            / (self.up_to[0] - self.after[0])
            * mean_diff
            * mean_diff
        )
        return F.max(
            when(
                (left_size > 0) & (right_size > 0),
                struct(gain.alias("gain"), count, total),
            )
        )


def bisect(points: Points, max_leaves: int) -> DataFrame:
    """Split the cluster with the highest gain until there are ``max_leaves``, or none has two distinct points.

    Returns (node, is_leaf, size, least, greatest, centre, sse), where the bounds refer to the first dimension.
    The root is 1, and the children of ``n`` are ``2n``, with the lower mean in that dimension, and ``2n + 1``.
    """
    return (
        _bisect_univariate(points, max_leaves)
        if points.width == 1
        else _bisect_multivariate(points, max_leaves)
    )


def predict_leaf(tree: list[Row], vector: Column) -> Column:
    """Assign a vector to a leaf by following the nearest child at each split. Returns null for a null vector."""
    centres = {row.node: row.centre for row in tree}

    def descend(node: int) -> Column:
        if 2 * node not in centres:
            return lit(node)
        children = Centres(np.array([centres[2 * node], centres[2 * node + 1]]))
        return when(children.nearest(vector) == 0, descend(2 * node)).otherwise(
            descend(2 * node + 1)
        )

    return when(vector.isNotNull(), descend(1))


def _bisect_multivariate(points: Points, max_leaves: int) -> DataFrame:
    vector = col("vector")
    new_leaves = {1: points}
    nodes = {1: fit_kmeans(points, 1).summary(points).first()}
    splits = {}
    for _ in range(max_leaves - 1):
        for node, node_points in new_leaves.items():
            centres = fit_kmeans(node_points, 2).ordered_by(node_points, "mean")
            if len(child_stats := sorted(centres.summary(node_points).collect())) == 2:
                splits[node] = node_points, centres, child_stats
        if not splits:
            break
        parent = max(
            splits,
            key=lambda node: nodes[node].sse
            - sum(stats.sse for stats in splits[node][2]),
        )
        (node_points, centres, child_stats), new_leaves = splits.pop(parent), {}
        for child, stats in enumerate(child_stats, 2 * parent):
            child_df = node_points.table.filter(
                centres.nearest(vector) == stats.cluster
            )
            nodes[child], new_leaves[child] = stats, Points.of(
                child_df, vector, col("weight")
            )
    rows = (
        (n, 2 * n not in nodes, row.size, row.least, row.greatest, row.centre, row.sse)
        for n, row in nodes.items()
    )
    return create_small_dataframe(points.table.sparkSession, rows, _TREE)


def _bisect_univariate(points: Points, max_leaves: int) -> DataFrame:
    value, weight = col("value"), col("weight")
    values_df = points.table.select(col("vector")[0].alias("value"), "weight")
    values_df = materialize(
        running_totals(values_df, [], ["value"], count=weight, sum=weight * value),
        "running-sums",
    )
    count, total = values_df.agg(F.max("count"), max_by("sum", "count")).first()
    nodes = {1: _Range((0, 0.0), (count or 1, total or 0.0))}
    splits: dict[int, Row] = {}
    new_leaves = [1]
    for _ in range(max_leaves - 1):
        best_splits = values_df.agg(
            *(nodes[node].best_cut() for node in new_leaves)
        ).first()
        splits |= {
            node: split
            for node, split in zip(new_leaves, best_splits, strict=True)
            if split is not None
        }
        if not splits:
            break
        parent = max(splits, key=lambda node: splits[node].gain)
        _, *split_point = splits.pop(parent)
        new_leaves = [2 * parent, 2 * parent + 1]
        nodes[2 * parent] = _Range(nodes[parent].after, tuple(split_point))
        nodes[2 * parent + 1] = _Range(tuple(split_point), nodes[parent].up_to)

    def label_members(node: int) -> Column:
        labels = {
            "node": node,
            "is_leaf": 2 * node not in nodes,
            "centre": nodes[node].centre,
        }
        return when(
            nodes[node].holds(),
            struct(*(lit(label).alias(name) for name, label in labels.items())),
        )

    assignments = values_df.select(
        value, weight, inline(array_compact(array(*map(label_members, nodes))))
    )
    tree = assignments.groupBy("node", "is_leaf", "centre").agg(
        F.sum(weight).alias("size"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.sum(weight * (value - col("centre")) ** 2).alias("sse"),
    )
    return tree.select(
        "node",
        "is_leaf",
        "size",
        "least",
        "greatest",
        array("centre").alias("centre"),
        "sse",
    )
