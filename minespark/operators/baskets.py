"""Basket data and minimum support thresholds for itemset mining."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_distinct,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    sort_array,
    xxhash64,
)

from minespark import limits
from minespark.operators.ranking import with_position
from minespark.sources.scratch import materialize


@dataclass(frozen=True)
class Support:
    """Minimum support as a fraction of baskets (``share``) and an absolute count (``at_least``). Both must be met."""

    share: float = 0.0
    at_least: int = 1

    def among(self, basket_count: int) -> int:
        # Use Fraction to avoid rounding errors: 0.07 * 100 is slightly above 7 in floating point.
        return max(
            1, self.at_least, math.ceil(Fraction(str(self.share)) * basket_count)
        )


class Baskets:
    """Long-format (basket, item) rows. Baskets are never collected into single records, and duplicates count once."""

    def __init__(self, rows: DataFrame, known_count: int | None = None):
        self.rows = rows
        self._count = known_count

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str | Column) -> "Baskets":
        """Build from the rows of ``df`` that have a non-null basket and a non-empty item."""
        rows = df.select(basket_col, item_col).toDF("basket", "item")
        return cls(rows.filter(col("basket").isNotNull() & (col("item") != "")))

    def materialized(self) -> "Baskets":
        """Materialize the rows. Use this when they are expensive to compute, since mining scans them three times."""
        return Baskets(materialize(self.rows, "baskets"))

    @property
    def count(self) -> int:
        if self._count is None:
            self._count = self.rows.select("basket").distinct().count()
        return self._count

    @cached_property
    def commonest_items(self) -> pa.Table:
        """(item, count) by descending row count, capped at the broadcast limit plus one to detect overflow."""
        item_counts = self.rows.groupBy("item").count().orderBy(desc("count"), "item")
        return item_counts.limit(limits.BROADCAST_ITEMS.of(self.rows) + 1).toArrow()

    @cached_property
    def estimated_count(self) -> int:
        """The exact basket count if known, else a HyperLogLog estimate (within about 1%) that shuffles no baskets."""
        if self._count is not None:
            return self._count
        return self.rows.agg(
            hll_sketch_estimate(hll_sketch_agg(xxhash64("basket"), 16))
        ).first()[0]


def item_support(baskets: Baskets) -> DataFrame:
    """Return each item's row count (occurrences), basket count (support) and relative support (share)."""
    counts = baskets.rows.groupBy("item").agg(
        F.count("*").alias("occurrences"), count_distinct("basket").alias("support")
    )
    return counts.withColumn("share", col("support") / lit(baskets.count))


def inverted_index(baskets: Baskets, block_length: int) -> DataFrame:
    """Return (item, block, baskets): each item's ascending posting list, split into blocks numbered from 0."""
    numbered = with_position(baskets.rows.distinct(), ["item"], ["basket"], "position")
    block = floor(col("position") / block_length).cast("int").alias("block")
    return numbered.groupBy("item", block).agg(
        sort_array(collect_list("basket")).alias("baskets")
    )


def find_heavy_hitters(baskets: Baskets, min_share: float, error: float) -> DataFrame:
    """Return (item, occurrences, total_rows) for items in at least ``min_share`` of the rows, using a compact sketch.

    Counts are overestimated by at most ``error * total_rows``, so items that close to the threshold may also appear.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the stream length.
    counter_count = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - error))
    sketch = call_function("approx_top_k", col("item"), lit(top_k), lit(counter_count))
    summary = baskets.rows.agg(sketch.alias("top"), F.count("*").alias("total_rows"))
    items = summary.select(inline("top"), "total_rows").toDF(
        "item", "occurrences", "total_rows"
    )
    return items.filter(col("occurrences") / col("total_rows") >= min_share)
