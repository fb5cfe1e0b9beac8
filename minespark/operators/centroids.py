"""Sparse document centroids, stored as one (cluster, term, weight) row per non-zero coordinate."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from minespark import limits
from minespark.sources.scratch import materialize
from minespark.sources.store import Replace, TableStore

# A broadcast in-memory Arrow table up to ``limits.BROADCAST_COORDINATES`` rows; a materialized DataFrame otherwise.
Table = pa.Table | DataFrame


@dataclass(frozen=True)
class Centroids:
    """Centroids of one or more clusterings with ``ks`` clusters each. Cluster ids run from 0 across all of them."""

    spark: SparkSession
    coordinates: Table
    ks: tuple[int, ...]
    # Set during fitting: the (cluster, term, total, documents) sums used to compute the mean coordinates.
    sums: Table | None = None

    @classmethod
    def of_table(cls, df: DataFrame, k: int) -> "Centroids":
        can_broadcast = df.count() <= limits.BROADCAST_COORDINATES.of(df)
        return cls(df.sparkSession, df.toArrow() if can_broadcast else df, (k,))

    @classmethod
    def load(cls, store: TableStore) -> "Centroids":
        return cls.of_table(store.read("centroids"), store.properties["clusters"])

    def save(self, store: TableStore, **properties) -> None:
        df = self.table.coalesce(1) if self.is_small else self.table
        store.commit(centroids=Replace(df), clusters=sum(self.ks), **properties)

    @property
    def is_small(self) -> bool:
        return isinstance(self.coordinates, pa.Table)

    @property
    def table(self) -> DataFrame:
        return (
            self.spark.createDataFrame(self.coordinates)
            if self.is_small
            else self.coordinates
        )

    @property
    def spans(self) -> list[slice]:
        """The range of cluster ids for each clustering."""
        return [
            slice(int(end) - k, int(end))
            for k, end in zip(self.ks, np.cumsum(self.ks), strict=True)
        ]

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        if self.is_small:
            clusters = self.coordinates["cluster"]
            squares = self.coordinates["weight"].to_numpy() ** 2
        else:
            clusters, squares = (
                self.table.groupBy("cluster")
                .agg(F.sum(col("weight") ** 2))
                .toArrow()
                .columns
            )
        return np.bincount(np.asarray(clusters), np.asarray(squares), sum(self.ks))

    @cached_property
    def shared(self) -> Broadcast | None:
        """A broadcast of the vocabulary and each coordinate's term index, cluster and weight, or None if too large."""
        if not self.is_small:
            return None
        terms = self.coordinates["term"].combine_chunks().dictionary_encode()
        columns = (
            terms.indices,
            self.coordinates["cluster"],
            self.coordinates["weight"],
        )
        return self.spark.sparkContext.broadcast(
            (terms.dictionary, *(column.to_numpy() for column in columns))
        )

    def release(self) -> None:
        """Destroy the broadcast variable, if any. It is recreated on the next access."""
        if (broadcast := vars(self).pop("shared", None)) is not None:
            broadcast.destroy()

    def renumbered(self, clusters: Sequence[int]) -> "Centroids":
        """Return a single clustering of the given clusters, reindexed from 0 in that order."""
        new_id = (
            array_position(lit(list(clusters)).cast("array<int>"), col("cluster")).cast(
                "int"
            )
            - 1
        )
        return Centroids.of_table(
            self.table.withColumn("cluster", new_id).filter("cluster >= 0"),
            len(clusters),
        )

    def moved(self, changes: Table, sizes: np.ndarray) -> "Centroids":
        """Return the updated centroids after adding ``changes`` to ``sums``. Empty clusters keep their centroids."""
        update = (
            _update_centroids_in_memory if self.is_small else _update_centroids_in_spark
        )
        coordinates, sums = update(self.coordinates, self.sums, changes, sizes)
        return Centroids(self.spark, coordinates, self.ks, sums)


def _update_centroids_in_spark(
    coordinates: DataFrame,
    sums: DataFrame | None,
    changes: DataFrame,
    sizes: np.ndarray,
) -> tuple[DataFrame, DataFrame]:
    if sums is not None:
        new_sums = (
            sums.union(changes)
            .groupBy("cluster", "term")
            .sum("total", "documents")
            .toDF(*changes.columns)
        )
        changes = materialize(new_sums.filter("documents > 0"), "cluster-sums")
    weight = col("total") / lit(sizes.tolist())[col("cluster")]
    means = changes.select("cluster", "term", weight.alias("weight"))
    if empty_clusters := np.flatnonzero(sizes == 0).tolist():
        means = means.union(
            materialize(
                coordinates.filter(col("cluster").isin(empty_clusters)),
                "kept-centroids",
            )
        )
    return means, changes


def _update_centroids_in_memory(
    coordinates: pa.Table, sums: pa.Table | None, changes: pa.Table, sizes: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    if sums is not None:
        grouped = pa.concat_tables([sums.cast(changes.schema), changes]).group_by(
            ["cluster", "term"]
        )
        new_sums = grouped.aggregate(
            [("total", "sum"), ("documents", "sum")]
        ).rename_columns(changes.column_names)
        changes = new_sums.filter(pc.field("documents") > 0)
    weights = changes["total"].to_numpy() / sizes[changes["cluster"].to_numpy()]
    means = pa.table(
        [changes["cluster"], changes["term"], weights], schema=coordinates.schema
    )
    empty_cluster_centroids = coordinates.filter(
        sizes[coordinates["cluster"].to_numpy()] == 0
    )
    return pa.concat_tables([means, empty_cluster_centroids]).combine_chunks(), changes
