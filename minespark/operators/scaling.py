"""Feature standardisation and a k-means model that stores its scaling parameters."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit, stddev_pop, when

from minespark.operators.kmeans import Centres, Points, fit_kmeans
from minespark.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, vector: Column, width: int) -> "Scaling":
        """Compute per-feature statistics, ignoring null vectors."""
        features = [vector[i] for i in range(width)]
        stats = df.agg(*map(avg, features), *map(stddev_pop, features)).first()
        stats = [stat or 0.0 for stat in stats]
        return cls(stats[:width], stats[width:])

    def apply(self, vector: Column) -> Column:
        """Standardise the vector. Constant features become 0, and null vectors stay null."""
        scaled = (
            (vector[i] - mean) / stddev if stddev else lit(0.0)
            for i, (mean, stddev) in enumerate(
                zip(self.means, self.deviations, strict=True)
            )
        )
        return when(vector.isNotNull(), array(*scaled))


@dataclass(frozen=True)
class Segmenter:
    """k-means centres and the feature scaling used to fit them."""

    scaling: Scaling
    centres: Centres

    @classmethod
    def fit(cls, df: DataFrame, vector: Column, width: int, k: int) -> "Segmenter":
        """Fit k-means on standardised features, numbering segments by ascending mean of the first feature."""
        scaling = Scaling.fit(df, vector, width)
        points = Points.of(df, scaling.apply(vector))
        return cls(scaling, fit_kmeans(points, k).ordered_by(points, "mean"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmenter":
        row = spark.read.parquet(path).first()
        return cls(Scaling(row.means, row.deviations), Centres(np.array(row.centres)))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (
            self.scaling.means,
            self.scaling.deviations,
            self.centres.vectors.tolist(),
        )
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        create_small_dataframe(spark, [row], schema).write.parquet(path)

    def segment(self, vector: Column) -> Column:
        return self.centres.nearest(self.scaling.apply(vector))
