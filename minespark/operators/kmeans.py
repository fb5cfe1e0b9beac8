"""k-means clustering of dense vectors using Spark ML.

Identical vectors are first deduplicated into one weighted point. A value shared by a third of all rows then costs the
same as any other, and clustering counts such as reviews per user only iterates over a few thousand points.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    from_json,
    lit,
    size,
    zip_with,
)

from minespark.session import choose_num_partitions, run_concurrently
from minespark.sources.scratch import materialize

ITERATIONS = 20
SEEDS = (1, 2, 3)
# Target number of vector elements per partition, for small and large datasets.
SMALL_PARTITION = 10_000
LARGE_PARTITION = 4_000_000
# Wider vectors use NumPy, because inline distance expressions would exceed the JVM's code size limit.
MAX_INLINE_WIDTH = 8


@dataclass(frozen=True)
class Points:
    """A materialized table of distinct (vector, weight) rows, with its row count and vector dimension."""

    table: DataFrame
    count: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, vector: Column, weight: Column | None = None
    ) -> "Points":
        """Aggregate the non-null ``vector`` arrays into weighted points. Each row's weight defaults to 1."""
        total_weight = F.count("*") if weight is None else F.sum(weight)
        deduplicated = df.groupBy(vector.cast("array<double>").alias("vector")).agg(
            total_weight.alias("weight")
        )
        table = materialize(deduplicated.filter("vector IS NOT NULL"), "points")
        count, width = table.agg(F.count("*"), F.max(size("vector"))).first()
        return cls(table, count, width or 1)

    def laid_out(self) -> DataFrame:
        """Partition and sort deterministically, so seeded initialisation is reproducible on any Spark cluster."""
        partitions = choose_num_partitions(
            self.count * self.width, SMALL_PARTITION, LARGE_PARTITION
        )
        # Hash in single precision to mask floating-point rounding differences in vectors computed from sums.
        return self.table.repartition(
            partitions, col("vector").cast("array<float>")
        ).sortWithinPartitions("vector")


@dataclass(frozen=True)
class Centres:
    """Cluster centres, with one row of ``vectors`` per cluster."""

    vectors: np.ndarray

    def nearest(self, vector: Column) -> Column:
        """Return the index of the nearest centre (the lowest on ties), or null for a null vector."""
        centres = self.vectors
        if len(centres) == 0:
            return lit(None).cast("int")
        if centres.shape[1] <= MAX_INLINE_WIDTH:
            distances = array(
                *(_squared_distance(vector, centre) for centre in centres.tolist())
            )
            return array_position(distances, array_min(distances)).cast("int") - 1

        @arrow_udf("int")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = vectors.flatten().to_numpy().reshape(-1, centres.shape[1])
            labels = np.zeros(len(vectors), dtype=np.int32)
            labels[is_valid] = np.argmin(
                [((matrix - centre) ** 2).sum(axis=1) for centre in centres], axis=0
            )
            return pa.array(labels, mask=~is_valid)

        return assign_clusters(vector)

    def centre(self, cluster: Column) -> Column:
        """Return the centre for the given cluster index as an array column."""
        return from_json(lit(str(self.vectors.tolist())), "array<array<double>>")[
            cluster
        ]

    def summary(self, points: Points) -> DataFrame:
        """Return each non-empty cluster's centre, size, SSE, and the min, mean and max of the first coordinate."""
        vector, weight = col("vector"), col("weight")
        labelled = points.table.withColumn("cluster", self.nearest(vector))
        diffs = zip_with(
            vector, self.centre(col("cluster")), lambda x, centre: x - centre
        )
        squared_distance = aggregate(
            diffs, lit(0.0), lambda acc, diff: acc + diff * diff
        )
        return labelled.groupBy("cluster").agg(
            self.centre(col("cluster")).alias("centre"),
            F.sum(weight).alias("size"),
            F.sum(weight * squared_distance).alias("sse"),
            F.min(vector[0]).alias("least"),
            (F.sum(weight * vector[0]) / F.sum(weight)).alias("mean"),
            F.max(vector[0]).alias("greatest"),
        )

    def ordered_by(self, points: Points, order_by: Column | str) -> "Centres":
        """Drop empty clusters and reindex the rest by sorting their ``summary`` on ``order_by``."""
        ranked = (
            self.summary(points)
            .orderBy(order_by, "cluster")
            .limit(len(self.vectors))
            .select("cluster")
        )
        return Centres(self.vectors[[row.cluster for row in ranked.collect()]])


def fit_kmeans(
    points: Points, k: int, iterations: int = ITERATIONS, seeds: tuple[int, ...] = SEEDS
) -> Centres:
    """Run k-means once per seed and return the centres of the lowest-cost run in ascending order.

    Fewer than ``k`` centres are returned only if there are fewer than ``k`` points.
    """
    if points.count <= k:
        vectors = [row.vector for row in points.table.limit(k).collect()]
        return Centres(np.array(sorted(vectors)).reshape(len(vectors), points.width))
    if k == 1:
        vector, weight = col("vector"), col("weight")
        mean = points.table.agg(
            *(
                F.sum(weight * vector[axis]) / F.sum(weight)
                for axis in range(points.width)
            )
        )
        return Centres(np.array([mean.first()]))

    train_df = points.laid_out().select(
        array_to_vector(col("vector")).alias("features"), "weight"
    )

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        estimator = KMeans(k=k, maxIter=iterations, seed=seed, weightCol="weight")
        model = estimator.fit(train_df)
        # On small datasets, the default two initialisation steps can yield fewer than k centres.
        while (
            len(centres := model.clusterCenters()) < k
            and estimator.getInitSteps() < 4 * k
        ):
            model = estimator.setInitSteps(2 * estimator.getInitSteps()).fit(train_df)
        return model.summary.trainingCost, sorted({tuple(centre) for centre in centres})

    _, best_centres = min(
        run_concurrently(points.table.sparkSession, fit_with_seed, seeds)
    )
    return Centres(np.array(best_centres))


def _squared_distance(vector: Column, centre: list[float]) -> Column:
    return sum((vector[axis] - value) ** 2 for axis, value in enumerate(centre))
