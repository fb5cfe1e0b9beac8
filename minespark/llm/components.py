"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Every step is an aggregation and a join, so no task holds a node's adjacency list.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    forest = materialize(directed_edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(forest):
        forest = materialize(
            _large_star(materialize(_small_star(forest), "edges")).distinct(), "edges"
        )
    return forest


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    return (
        endpoints.groupBy("end")
        .agg((F.max("is_leaf") * count("*")).alias("uses"))
        .filter("uses > 1")
        .count()
        == 0
    )


def _with_smallest_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours_df = (
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")
    )
    return skew_join(edges, min_neighbours_df, join_key, "left")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return _with_smallest_neighbour(edges, "node").select(
        child.alias("node"), col("smallest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return _with_smallest_neighbour(edges, "root").select(
        "node", coalesce("smallest", "root").alias("root")
    )
