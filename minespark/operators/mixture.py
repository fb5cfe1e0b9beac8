"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM) on weighted distinct points.

Each iteration is one pass: tasks compute sufficient statistics per component, and Spark sums them. Spark ML's
estimator is not used because it has no variance floor, so variances collapse on heavily repeated values, and because
its raw densities underflow on long-tailed data. This implementation works in log space.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    lit,
    log,
    try_divide,
)

from minespark.operators.kmeans import Points
from minespark.session import cached
from minespark.sources.tables import create_small_dataframe

MAX_ITERATIONS = 100
# EM has converged once the mean log-likelihood improves by less than this.
TOLERANCE = 1e-3
# Regularisation added to each variance, as a fraction of the overall variance on that axis.
VARIANCE_FLOOR = 1e-9

_TABLE = "component int, weight double, mean array<double>, covariance array<double>"


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture model with a weight, mean vector and covariance matrix per component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Mixture":
        rows = sorted(spark.read.schema(_TABLE).parquet(path).collect())
        covariances = np.array(
            [np.reshape(row.covariance, (len(row.mean), -1)) for row in rows]
        )
        return cls(
            np.array([row.weight for row in rows]),
            np.array([row.mean for row in rows]),
            covariances,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).write.parquet(path)

    @property
    def free_parameters(self) -> int:
        k, width = self.means.shape
        return k - 1 + k * width + k * width * (width + 1) // 2

    def table(self, spark: SparkSession) -> DataFrame:
        """Return (component, weight, mean, covariance), with each covariance flattened in row-major order."""
        flattened = [covariance.ravel().tolist() for covariance in self.covariances]
        rows = zip(
            range(len(flattened)),
            self.weights.tolist(),
            self.means.tolist(),
            flattened,
            strict=True,
        )
        return create_small_dataframe(spark, rows, _TABLE)

    def score(self, df: DataFrame, vector: Column) -> DataFrame:
        """Add the most likely ``component`` (lowest index on ties), its ``probability`` and the ``log_density``."""
        log_probs = []
        for log_scale, mean, whitening in self.factored():
            centred = [
                vector[axis] - centre for axis, centre in enumerate(mean.tolist())
            ]
            whitened = (
                sum(centred[axis] * row[axis] for axis in np.flatnonzero(row))
                for row in whitening.tolist()
            )
            log_probs.append(log_scale - sum(value**2 for value in whitened) / 2)
        scored = df.withColumn("_terms", array(*log_probs).cast("array<double>"))
        scored = scored.withColumn("_top", array_max("_terms"))
        sum_exp = lit(
            sum(
                exp(col("_terms")[component] - col("_top"))
                for component in range(len(log_probs))
            )
        )
        return scored.select(
            *df.columns,
            (array_position("_terms", col("_top")).cast("int") - 1).alias("component"),
            try_divide(lit(1.0), sum_exp).alias("probability"),
            (col("_top") + log(sum_exp)).alias("log_density"),
        )

    def report(self, points: Points) -> DataFrame:
        """Return ``table`` with ``users`` per component, ``total_users`` and the mean ``log_likelihood``."""
        weight = col("weight")
        grouped = self.score(points.table, col("vector")).groupBy("component")
        stats = grouped.agg(
            F.sum(weight).alias("users"),
            F.sum(weight * col("log_density")).alias("fit"),
        ).collect()
        user_counts = {row.component: row.users for row in stats}
        total_users = sum(user_counts.values())
        sizes = lit(
            [user_counts.get(component, 0) for component in range(len(self.weights))]
        ).cast("array<bigint>")
        return self.table(points.table.sparkSession).select(
            "*",
            sizes[col("component")].alias("users"),
            lit(total_users).cast("bigint").alias("total_users"),
            lit(sum(row.fit for row in stats) / max(total_users, 1)).alias(
                "log_likelihood"
            ),
        )

    def factored(self) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """Return (c, mean, W) per component, such that log(weight * density) is ``c - |W (x - mean)|^2 / 2``."""
        whitenings = (
            np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
            for covariance in self.covariances
        )
        return [
            (
                float(
                    np.log(weight)
                    + np.log(np.diag(whitening) / np.sqrt(2 * np.pi)).sum()
                ),
                mean,
                whitening,
            )
            for weight, mean, whitening in zip(
                self.weights, self.means, whitenings, strict=True
            )
        ]


class _Fit(NamedTuple):
    """The result of an EM iteration: the updated mixture and the mean log-likelihood before the update."""

    likelihood: float
    mixture: Mixture


def fit_mixture(points: Points, k: int) -> Mixture:
    """Fit a mixture of ``k`` components, sorted by their mean on the first axis."""
    return fit_mixtures(points, [k])[0]


def fit_mixtures(
    points: Points, ks: Sequence[int], min_variance: float = 0.0
) -> list[Mixture]:
    """Fit one mixture per k, keeping the more likely of two fixed initialisations. All fits share each data pass."""
    if points.count == 0:
        return [Mixture(np.empty(0), np.empty(0), np.empty(0)) for _ in ks]
    with cached(points.laid_out()) as points_df:
        mean, covariance = _mean_and_covariance(points_df, points.width)
        variances = np.diag(covariance)
        floor = np.diag(
            np.maximum(
                VARIANCE_FLOOR * np.where(variances > 0, variances, 1.0), min_variance
            )
        )
        fits = _run_em(
            points_df,
            [
                init
                for k in ks
                for init in _initial_mixtures(mean, covariance + floor, k)
            ],
            floor,
        )
    by_likelihood = sorted(fits, key=lambda fit: -fit.likelihood)
    return [
        _sort_by_mean(
            next(fit.mixture for fit in by_likelihood if len(fit.mixture.weights) == k)
        )
        for k in ks
    ]


def log_likelihoods(points: Points, mixtures: list[Mixture]) -> list[float]:
    """Compute each mixture's mean log-likelihood over the points in a single pass."""
    return [fit.likelihood for fit in _em_step(points.table, mixtures)]


def _mean_and_covariance(
    points_df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the overall mean and covariance with two single-component EM steps.

    The second step is centred on the mean to avoid catastrophic cancellation in the covariance.
    """
    mean = np.zeros(width)
    for _ in range(2):
        (fit,) = _em_step(
            points_df, [Mixture(np.ones(1), mean[None], np.eye(width)[None])]
        )
        mean = fit.mixture.means[0]
    return mean, fit.mixture.covariances[0]


def _initial_mixtures(
    mean: np.ndarray, covariance: np.ndarray, k: int
) -> list[Mixture]:
    """Return two initialisations: narrow, spaced components for separate clusters, concentric ones for long tails."""
    weights = np.full(k, 1 / k)
    steps = np.linspace(-1, 1, k)
    direction = covariance[0] / np.sqrt(covariance[0, 0])
    evenly_spaced = Mixture(
        weights,
        mean + np.outer(steps, direction),
        np.tile(covariance / k**2, (k, 1, 1)),
    )
    concentric = Mixture(
        weights, np.tile(mean, (k, 1)), covariance * 16.0 ** steps[:, None, None]
    )
    return [evenly_spaced, concentric]


def _run_em(
    points_df: DataFrame, initial_mixtures: list[Mixture], floor: np.ndarray
) -> list[_Fit]:
    """Run EM on all initial mixtures together, until each converges or reaches ``MAX_ITERATIONS``."""
    fits = [_Fit(-np.inf, mixture) for mixture in initial_mixtures]
    unconverged = set(range(len(fits)))
    for _ in range(MAX_ITERATIONS):
        if not (indices := sorted(unconverged)):
            break
        for i, fit in zip(
            indices,
            _em_step(points_df, [fits[i].mixture for i in indices], floor),
            strict=True,
        ):
            if fit.likelihood - fits[i].likelihood < TOLERANCE:
                unconverged.remove(i)
            fits[i] = fit
    return fits


def _em_step(
    points_df: DataFrame, mixtures: list[Mixture], floor: np.ndarray | float = 0.0
) -> list[_Fit]:
    """Run one EM iteration for every mixture in a single pass."""
    factored = [mixture.factored() for mixture in mixtures]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for i, components in enumerate(factored):
                sums = _moments(components, vectors, batch["weight"].to_numpy())
                positions = np.arange(len(sums))
                yield pa.record_batch(
                    {
                        "mixture": np.full_like(positions, i),
                        "place": positions,
                        "sum": sums,
                    }
                )

    partial_sums = points_df.mapInArrow(
        compute_partial_sums, "mixture long, place long, sum double"
    )
    totals = sorted(partial_sums.groupBy("mixture", "place").sum("sum").collect())
    return [
        _m_step(
            mixture,
            np.array(
                [total for mixture_index, _, total in totals if mixture_index == i]
            ),
            floor,
        )
        for i, mixture in enumerate(mixtures)
    ]


def _moments(
    components: list[tuple], vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, then each component's weighted sum of outer products of (1, x - mean), flattened."""
    log_probs = np.array(
        [
            c - (((vectors - mean) @ w.T) ** 2).sum(axis=1) / 2
            for c, mean, w in components
        ]
    )
    log_density = np.logaddexp.reduce(log_probs)
    sums = [[log_density @ weights]]
    for (_, mean, _), responsibilities in zip(
        components, np.exp(log_probs - log_density) * weights, strict=True
    ):
        augmented = np.column_stack([np.ones(len(vectors)), vectors - mean])
        sums.append(((augmented.T * responsibilities) @ augmented).ravel())
    return np.concatenate(sums)


def _m_step(mixture: Mixture, sums: np.ndarray, floor: np.ndarray | float) -> _Fit:
    k, width = mixture.means.shape
    moments = sums[1:].reshape(k, width + 1, width + 1)
    # Clamp the mass of empty components to a tiny positive value so their log-weight stays finite.
    masses = np.maximum(moments[:, 0, 0], 1e-100)
    moments = (moments + moments.transpose(0, 2, 1)) / (2 * masses[:, None, None])
    shifts = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - shifts[:, :, None] * shifts[:, None, :] + floor
    return _Fit(
        float(sums[0] / masses.sum()),
        Mixture(masses / masses.sum(), mixture.means + shifts, covariances),
    )


def _sort_by_mean(mixture: Mixture) -> Mixture:
    order = np.argsort(mixture.means[:, 0], kind="stable")
    return Mixture(
        mixture.weights[order], mixture.means[order], mixture.covariances[order]
    )
