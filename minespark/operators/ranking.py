"""Per-group ranking and running totals that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from minespark.sources.scratch import materialize

Order = Sequence[Column | str]


def top_n(df: DataFrame, keys: Sequence[str], order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark also applies the limit before
    the shuffle, so each task shuffles at most ``n`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add a consecutive, 0-based row number within each group. Keys must not be null.

    Rows are range-partitioned into roughly equal sizes, so a skewed group spans many partitions. A row's number is
    its index within its group and partition plus the group's row count in preceding partitions.
    """
    partitioned = _range_partition(df, keys, order_by)
    range_keys = [*keys, "_range"]
    sizes = partitioned.groupBy(*range_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offsets = sizes.select(
        *range_keys,
        (_sum_preceding_ranges("_rows", keys) - col("_first")).alias("_shift"),
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns, (col("_place") + col("_shift")).alias(name)
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """Add an inclusive per-group cumulative sum of each named measure, partitioning as in ``with_position``."""
    partitioned = _range_partition(df, keys, order_by)
    range_keys = [*keys, "_range"]
    sums = partitioned.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets = sums.select(
        *range_keys,
        *(_sum_preceding_ranges(name, keys).alias(f"_{name}") for name in measures),
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (col(f"_{name}") + F.sum(value).over(window)).alias(name)
        for name, value in measures.items()
    )
    return partitioned.join(offsets, range_keys).select(*df.columns, *totals)


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_range`` and a per-partition sequence number ``_place``."""
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = partitioned.withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize to give both downstream plans the same partitioning.
    return materialize(numbered, "ranges")


def _sum_preceding_ranges(value_col: str, keys: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding range partitions.

    The input has one row per group and partition, so a window never has more rows than there are partitions.
    """
    # With no keys, partition by an always-true expression to suppress Spark's warning about this small window.
    group_window = Window.partitionBy(*(keys or [col("_range") >= 0]))
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))
