"""Shared training utilities for the text classifiers: bounded sampling, sparse matrices and the optimiser."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from minespark.llm.batches import (
    to_list_array,
    named,
    lengths_to_offsets,
    sanitise_text,
)

_BATCH_ROWS = 256
# Prevents a rare feature's small initial gradients from updating its weight at the full learning rate.
_ADAGRAD_EPSILON = 1e-3


def deduplicate_labels(labels: DataFrame, id: str, label: str) -> DataFrame:
    """Return the highest ``label`` for each ``id``, ignoring rows where either is null."""
    valid_df = labels.select(
        named(id).alias("id"), named(label).cast("int").alias("label")
    ).dropna()
    return valid_df.groupBy("id").agg(F.max("label").alias("label"))


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``id`` hashes, a uniform sample reproducible on any cluster."""
    # Prefilter by hash, since a per-partition top-k would send far more than the sample to a single task.
    id_hash = xxhash64("id")
    fraction = (2 * size + 100) / max(1, df.count())
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *df.columns)
        .limit(size)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, size: int, id: str, text: str
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for a sample of ``size`` labelled ids.

    The sample is small enough to broadcast, which avoids shuffling the text. Duplicate ids in ``docs`` are preserved.
    """
    sample_df = sample_by_hash(deduplicate_labels(labels, id, label), size)
    return docs.select(named(id).alias("id"), sanitise_text(text).alias("text")).join(
        broadcast(sample_df), "id"
    )


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix. Row ``i`` holds the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix counting each (row, column) pair. Column indices must fit in 32 bits."""
        pairs, counts = np.unique(
            row_indices.astype(np.int64) << 32 | col_indices.astype(np.int64),
            return_counts=True,
        )
        offsets = np.searchsorted(pairs, np.arange(num_rows + 1) << 32)
        return cls(offsets, pairs.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def of_ones(cls, columns: pa.ListArray) -> "SparseRows":
        indices = columns.flatten().to_numpy()
        return cls(
            lengths_to_offsets(columns.value_lengths().to_numpy()),
            indices,
            np.ones(len(indices), np.float32),
        )

    def column_lists(self) -> pa.ListArray:
        return to_list_array(self.column, self.offsets)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = lengths_to_offsets(lengths)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], lengths
        )
        return SparseRows(
            offsets, self.column[entry_indices], self.value[entry_indices]
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one value per column."""
        num_rows = len(self.offsets) - 1
        return np.bincount(
            self.per_entry(np.arange(num_rows)),
            self.value * weights[self.column],
            num_rows,
        )

    def transposed_times(self, row_values: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.column, self.value * self.per_entry(row_values), num_columns
        )


class Adagrad:
    """Optimiser that updates an array in place, with per-weight decaying learning rates and an optional L1 penalty."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, l1: np.ndarray | None = None
    ):
        self._weights = weights
        self._rate = learning_rate
        self._l1 = l1
        self._squares = np.full_like(weights, _ADAGRAD_EPSILON)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient * gradient
        step_sizes = self._rate / np.sqrt(self._squares)
        self._weights -= step_sizes * gradient
        if self._l1 is not None:
            self._weights -= np.clip(
                self._weights, -step_sizes * self._l1, step_sizes * self._l1
            )


def minibatches(
    num_rows: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    for _ in range(num_steps if num_rows else 0):
        yield rng.choice(num_rows, min(num_rows, _BATCH_ROWS), replace=False)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
