"""Data skew handling: salted joins for hot keys, and repartitioning of small inputs."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from minespark import limits
from minespark.session import cached, get_full_parallelism

MAX_HOT_KEYS = 10_000
MAX_SHARDS = 100_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
SAMPLED_ROWS_PER_SHARD = 100
# Spark's minimum file split size. An input with fewer bytes than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 << 20
# Number of blocks of array data assigned to each task.
BLOCKS_PER_TASK = 48

Keys = str | Sequence[str]


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup_df`` that has few rows per key; ``how`` is inner or one of the left joins.

    Each hot key is salted across a number of shards proportional to its row count, and its lookup rows are
    replicated to every shard. Other keys join as usual. A large ``rows`` is evaluated twice, once to detect hot keys,
    so it should be a scan or a materialized table.
    """
    return skew_join_all(rows, {tuple(_to_key_list(on)): lookup_df}, how)


def skew_join_all(
    rows: DataFrame, lookups: Mapping[Keys, DataFrame], how: str = "inner"
) -> DataFrame:
    """Chain several skew joins on columns of ``rows``, detecting hot keys on the original input."""
    joined = rows
    for on, lookup_df in lookups.items():
        # An automatic broadcast join does not shuffle the rows, so it needs no salting.
        can_broadcast = _estimate_size_bytes(lookup_df) <= _get_broadcast_threshold(
            rows
        )
        salt = (
            _Salt(_to_key_list(on))
            if can_broadcast
            else _Salt.for_hot_keys(rows, _to_key_list(on))
        )
        joined = salt.join(salt.scatter(joined), lookup_df, how)
    return joined


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Keys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``skew_join`` of ``rows`` to any lookup table, salting and shuffling ``rows`` once."""
    salt = _Salt.for_hot_keys(rows, _to_key_list(on))
    salted_df = (
        salt.scatter(rows)
        .repartition(get_full_parallelism(rows), *salt.join_keys)
        .sortWithinPartitions(*salt.join_keys)
    )
    with cached(salted_df):
        yield partial(salt.join, salted_df)


def fan_out_join(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    fan: int | None = None,
    width: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join whose output is much larger than its input, in ``width`` partitions if given.

    Spark plans tasks and broadcasts by input size, so this join defaults to full parallelism and never broadcasts.
    Unless the rows per key are known to be bounded, pass ``fan``, the expected matches per row: keys are then salted
    as in ``skew_join``, based on their estimated output size.
    """
    salt = (
        _Salt.for_hot_keys(rows, _to_key_list(on), fan)
        if fan
        else _Salt(_to_key_list(on))
    )
    sides = salt.scatter(rows), salt.copy(other)
    left, right = (
        side.repartition(width or get_full_parallelism(rows), *salt.join_keys)
        for side in sides
    )
    return left.join(right.hint("merge"), salt.join_keys, how).drop("_shard")


def num_partitions_for_entries(rows: DataFrame, num_entries: int) -> int:
    """Return the partition count for building or exploding arrays with ``num_entries`` elements in total."""
    return max(
        get_full_parallelism(rows),
        math.ceil(num_entries / (limits.BLOCK_ENTRIES.of(rows) * BLOCKS_PER_TASK)),
    )


def apply_in_blocks(
    rows: DataFrame,
    key: str,
    num_entries: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Hash ``rows`` into blocks by ``key`` and apply ``func`` to each block. Assumes there are no hot keys.

    ``num_entries`` is the approximate total number of array elements in ``rows``. With ``num_buckets``, each
    partition holds the keys of one bucket of a stored table with that many buckets.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(num_cores, math.ceil(num_entries / limits.BLOCK_ENTRIES.of(rows)))
    if num_buckets:
        num_blocks = math.ceil(num_blocks / num_buckets) * num_buckets
    blocks_df = rows.withColumn(
        "_block", pmod(xxhash64(key), lit(num_blocks)).cast("int")
    )
    blocks_df = blocks_df.repartitionById(
        num_buckets or num_partitions_for_entries(rows, num_entries), "_block"
    )
    return blocks_df.groupBy("_block").applyInArrow(func, schema)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input whose scan is too small to use every core. Call before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if _estimate_size_bytes(rows) < num_cores * MIN_SPLIT_BYTES
        else rows
    )


@dataclass(frozen=True)
class _Salt:
    """A salting plan: the join keys and the shard count (``_shards``) for up to ``MAX_HOT_KEYS`` hot key values."""

    keys: list[str]
    hot: DataFrame | None = None

    @classmethod
    def for_hot_keys(cls, rows: DataFrame, keys: list[str], fan: int = 1) -> "_Salt":
        """Detect hot keys from a sample. A missed key slows the join but does not change its result."""
        if _estimate_size_bytes(rows) * fan < limits.SKEW_CHECK_BYTES.of(rows):
            return cls(keys)
        rows_per_shard = max(1, limits.HOT_KEY_ROWS.of(rows) // fan)
        fraction = min(1.0, SAMPLED_ROWS_PER_SHARD / rows_per_shard)
        num_shards = least(
            ceil(count("*") / (fraction * rows_per_shard)), lit(MAX_SHARDS)
        )
        shard_counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(num_shards.alias("_shards"))
        )
        hot_keys = (
            shard_counts.filter("_shards > 1")
            .orderBy(desc("_shards"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        return cls(
            keys,
            rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None,
        )

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self.hot is None else [*self.keys, "_shard"]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one shard by hash. Unlike a random salt, this is stable across task retries."""
        hashable_cols = (
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
        quoted_cols = ("`" + name.replace("`", "``") + "`" for name in hashable_cols)
        # Include the partition id to spread duplicate rows across shards.
        return self._with_shard(
            rows, pmod(xxhash64(*quoted_cols, spark_partition_id()), col("_shards"))
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(
            lookup_df, explode(sequence(lit(0), col("_shards") - 1))
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return salted_df.join(self.copy(lookup_df), self.join_keys, how).drop("_shard")

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        if self.hot is None:
            return df
        with_shard_counts = df.join(broadcast(self.hot), self.keys, "left").fillna(
            1, "_shards"
        )
        return with_shard_counts.withColumn("_shard", shard).drop("_shards")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, parsing values such as ``-1``, ``256k`` or ``10MB``."""
    setting = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return int(setting.rstrip("kmgtp")) << 10 * ("kmgtp".find(setting[-1]) + 1)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which Spark uses to choose broadcast joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
