"""Closed itemset mining by prefix-preserving closure extension (Uno, Kiyomi and Arimura, 2004).

A closed itemset is extended by one item, then by every item common to its remaining baskets (the closure).
Intermediate subsets are never enumerated, so duplicates of a large basket produce a single itemset. Each closed
itemset has one parent, so none is generated twice, and one pass over the chunks extends a whole level of the tree.

Items are encoded as integer codes, most frequent first. An itemset is extended only by codes below its ``core``,
the code added last. Its ``tail`` lists the other codes with which it stays frequent; its children can add only those.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from minespark import limits
from minespark.operators.baskets import Baskets
from minespark.operators.bitmaps import (
    collect_frequent_items,
    default_parallelism,
    min_chunk_count,
    build_bitmap_chunks,
    unpack_bitmaps,
)
from minespark.session import cached
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

_SETS = "codes array<int>, core int, tail array<int>, support long"


def mine(baskets: Baskets, min_support: int) -> DataFrame | None:
    """Return (items, support, is_maximal) per closed frequent itemset, or None if items exceed the broadcast limit."""
    if (items := collect_frequent_items(baskets, min_support)) is None:
        return None
    spark = baskets.rows.sparkSession
    item_count = len(items)
    level = create_small_dataframe(
        spark, [([], item_count, list(range(item_count)), None)], _SETS
    )
    closed_itemsets = level.limit(0)
    with cached(
        build_bitmap_chunks(
            baskets,
            items,
            max(min_chunk_count(baskets, item_count), default_parallelism(baskets)),
        )
    ) as chunks:
        while children := [
            _extend_itemsets(chunks, item_count, parents, min_support)
            for parents in _iter_parent_batches(level)
        ]:
            level = reduce(DataFrame.union, children)
            closed_itemsets = closed_itemsets.union(level)
    item_lookup = lit(items.to_pylist()).cast(
        f"array<{dict(baskets.rows.dtypes)['item']}>"
    )
    decoded_items = sort_array(transform("codes", lambda code: item_lookup[code]))
    return closed_itemsets.select(
        decoded_items.alias("items"), "support", (size("tail") == 0).alias("is_maximal")
    )


def _iter_parent_batches(level: DataFrame) -> Iterator[pa.Table]:
    """Yield the extendable itemsets in batches small enough to broadcast."""
    extendable = level.filter(array_min("tail") < col("core")).drop("support")
    entry_count = extendable.agg(F.sum(size("codes") + size("tail"))).first()[0] or 0
    batch_count = math.ceil(entry_count / limits.BROADCAST_ITEMSETS.of(level))
    for batch_id in range(batch_count):
        yield extendable.filter(
            pmod(xxhash64("codes"), lit(batch_count)) == batch_id
        ).toArrow()


def _extend_itemsets(
    chunks: DataFrame, item_count: int, parents: pa.Table, min_support: int
) -> DataFrame:
    spark = chunks.sparkSession
    parents_broadcast = spark.sparkContext.broadcast(parents)

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bitmaps in unpack_bitmaps(batches, item_count):
            for start in range(0, len(parents_broadcast.value), 256):
                itemsets = enumerate(
                    parents_broadcast.value.slice(start, 256).to_pylist(), start
                )
                columns = zip(
                    *(
                        _pair_counts(bitmaps, parent_id, **parent)
                        for parent_id, parent in itemsets
                    )
                )
                yield pa.record_batch(
                    list(map(np.concatenate, columns)),
                    ["parent", "core", "code", "support"],
                )

    partial_counts = chunks.mapInArrow(
        count_support, "parent long, core int, code int, support long"
    )
    totals = partial_counts.groupBy("parent", "core", "code").agg(
        F.sum("support").alias("support")
    )
    extensions = (
        totals.filter(col("support") >= min_support)
        .groupBy("parent", "core")
        .agg(
            F.max("support").alias("support"),
            collect_list(struct("code", "support")).alias("with"),
        )
    )
    extensions = extensions.withColumn(
        "gained",
        F.filter("with", lambda item: item["support"] == col("support"))["code"],
    )
    parents_df = spark.createDataFrame(
        pa.table({"parent": np.arange(len(parents)), "codes": parents["codes"]})
    )
    # Prefix-preserving check: an itemset whose closure adds a code above its core belongs to another parent.
    children = extensions.filter(array_max("gained") == col("core")).join(
        parents_df, "parent"
    )
    codes = concat("codes", "gained")
    tail = array_except("with.code", "gained")
    result = materialize(
        children.select(codes.alias("codes"), "core", tail.alias("tail"), "support"),
        "closed-sets",
    )
    parents_broadcast.destroy()
    return result


def _pair_counts(
    bitmaps: np.ndarray, parent_id: int, codes: list[int], core: int, tail: list[int]
) -> tuple:
    """Count co-occurrences of each extension code with each tail code in an itemset's supporting baskets."""
    support_bitmap = np.bitwise_and.reduce(bitmaps[codes])
    tail_codes = np.sort(tail).astype(np.int32)
    word_indices = np.flatnonzero(support_bitmap)
    projected = (
        bitmaps[tail_codes].take(word_indices, axis=1) & support_bitmap[word_indices]
    )
    counts = np.array(
        [
            np.bitwise_count(projected & row).sum(axis=1, dtype=np.int64)
            for row in projected[tail_codes < core]
        ]
    )
    extension_idx, tail_idx = np.nonzero(counts)
    return (
        np.full(len(tail_idx), parent_id),
        tail_codes[extension_idx],
        tail_codes[tail_idx],
        counts[extension_idx, tail_idx],
    )
