"""Two-pass frequent itemset mining with the SON algorithm (Savasere, Omiecinski and Navathe, VLDB 1995).

Baskets are hashed into chunks of bounded size. An itemset with support ``s`` has support of at least ``s / n``
in one of ``n`` chunks, so the first pass mines each chunk at that lower threshold, and the second counts the
resulting candidates in every chunk. The result is exact and takes two passes regardless of itemset size.
"""

import math
from collections.abc import Iterator
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array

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

# Below this per-chunk support, too many itemsets appear frequent by chance.
MIN_CHUNK_SUPPORT = 12
# Number of bitmap words ANDed per numpy call.
WORDS_PER_STEP = 1 << 18


def mine_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int | None
) -> DataFrame | None:
    """Return (items, support) for all frequent itemsets, or None if the job exceeds the algorithm's size limits."""
    if (items := collect_frequent_items(baskets, min_support)) is None:
        return None
    min_chunks = min_chunk_count(baskets, len(items))
    max_chunks = max(1, min_support // MIN_CHUNK_SUPPORT)
    if min_chunks > max_chunks:
        return None
    chunk_count = max(min_chunks, min(max_chunks, default_parallelism(baskets)))
    chunk_support = math.ceil(min_support / chunk_count)
    item_count = len(items)
    max_candidates = limits.BROADCAST_ITEMSETS.of(baskets.rows)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bitmaps in unpack_bitmaps(batches, item_count):
            itemsets = (
                codes
                for codes, _ in _mine_frequent_extensions(
                    (), np.arange(item_count), bitmaps, chunk_support, max_size
                )
            )
            yield pa.record_batch(
                {
                    "codes": pa.array(
                        islice(itemsets, max_candidates + 1), pa.list_(pa.int32())
                    )
                }
            )

    with cached(build_bitmap_chunks(baskets, items, chunk_count)) as chunks:
        candidates = (
            chunks.mapInArrow(find_candidates, "codes array<int>")
            .distinct()
            .limit(max_candidates + 1)
            .toArrow()
        )
        if candidates.num_rows > max_candidates:
            return None
        return _count_global_supports(
            chunks, items, candidates["codes"].combine_chunks(), min_support
        )


def estimate_frequent_itemsets(
    baskets: Baskets, min_support: int, tolerance: float
) -> DataFrame | None:
    """Estimate (items, support) from the first pass only, or return None if there are too many items to broadcast.

    Each chunk is mined at its share of ``min_support``, lowered by the fraction ``tolerance``, and counts are summed.
    Support is undercounted only in chunks where an itemset misses that threshold, and chunks are as large as allowed.
    """
    if (items := collect_frequent_items(baskets, min_support)) is None:
        return None
    chunk_count = min_chunk_count(baskets, len(items))
    chunk_support = math.ceil((1 - tolerance) * min_support / chunk_count)

    def mine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bitmaps in unpack_bitmaps(batches, len(items)):
            for results in batched(
                _mine_frequent_extensions(
                    (), np.arange(len(items)), bitmaps, chunk_support, None
                ),
                10_000,
            ):
                itemsets, supports = map(pa.array, zip(*results))
                decoded_itemsets = pa.ListArray.from_arrays(
                    itemsets.offsets, items.take(itemsets.values)
                )
                yield pa.record_batch({"items": decoded_itemsets, "support": supports})

    schema = f"items array<{dict(baskets.rows.dtypes)['item']}>, support long"
    local_supports = build_bitmap_chunks(baskets, items, chunk_count).mapInArrow(
        mine_chunks, schema
    )
    totals = local_supports.groupBy(sort_array("items").alias("items")).agg(
        F.sum("support").alias("support")
    )
    return totals.filter(col("support") >= min_support)


def count(baskets: Baskets, itemsets: DataFrame) -> DataFrame | None:
    """Return (items, support) for the given itemsets with nonzero support, or None if too many to broadcast."""
    max_candidates = limits.BROADCAST_ITEMSETS.of(itemsets)
    candidates = (
        itemsets.select("items")
        .limit(max_candidates + 1)
        .toArrow()["items"]
        .combine_chunks()
    )
    encoded = candidates.flatten().dictionary_encode()
    items = encoded.dictionary
    if len(candidates) > max_candidates or len(items) > limits.BROADCAST_ITEMS.of(
        itemsets
    ):
        return None
    chunks = build_bitmap_chunks(
        baskets,
        items,
        max(min_chunk_count(baskets, len(items)), default_parallelism(baskets)),
    )
    return _count_global_supports(
        chunks,
        items,
        pa.ListArray.from_arrays(candidates.offsets, encoded.indices),
        min_support=1,
    )


def _count_global_supports(
    chunks: DataFrame, items: pa.Array, candidates: pa.ListArray, min_support: int
) -> DataFrame:
    """Sum the support of ``candidates`` (indices into ``items``) over all chunks and keep the frequent ones."""
    spark = chunks.sparkSession
    item_count = len(items)
    broadcast_candidates = spark.sparkContext.broadcast(
        (candidates.offsets.to_numpy(), candidates.values.to_numpy())
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bitmaps in unpack_bitmaps(batches, item_count):
            counts = _count_itemsets(bitmaps, *broadcast_candidates.value)
            nonzero_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"candidate": nonzero_ids, "support": counts[nonzero_ids]}
            )

    local_supports = chunks.mapInArrow(count_candidates, "candidate long, support long")
    totals = local_supports.groupBy("candidate").agg(F.sum("support").alias("support"))
    decoded_itemsets = pa.ListArray.from_arrays(
        candidates.offsets, items.take(candidates.values)
    )
    lookup_df = spark.createDataFrame(
        pa.table({"candidate": np.arange(len(candidates)), "items": decoded_itemsets})
    )
    frequent = totals.filter(col("support") >= min_support).join(lookup_df, "candidate")
    supports = materialize(
        frequent.select(sort_array("items").alias("items"), "support"), "itemsets"
    )
    broadcast_candidates.destroy()
    return supports


def _mine_frequent_extensions(
    prefix: tuple[int, ...],
    codes: np.ndarray,
    bitmaps: np.ndarray,
    min_support: int,
    max_size: int | None,
) -> Iterator[tuple[tuple[int, ...], int]]:
    """Yield each frequent extension of ``prefix`` with its support; ``bitmaps`` has one basket bitmap per item code."""
    supports = np.bitwise_count(bitmaps).sum(axis=1)
    is_frequent = supports >= min_support
    codes = codes[is_frequent]
    bitmaps = bitmaps[is_frequent]
    supports = supports[is_frequent].tolist()
    for index, code in enumerate(codes.tolist()):
        itemset = (*prefix, code)
        yield itemset, supports[index]
        if index and len(itemset) != max_size:
            # Drop bitmap words in which no basket contains the itemset. For a rare itemset, that is nearly all.
            nonzero_words = np.flatnonzero(bitmaps[index])
            intersections = (
                bitmaps[:index].take(nonzero_words, axis=1)
                & bitmaps[index, nonzero_words]
            )
            yield from _mine_frequent_extensions(
                itemset, codes[:index], intersections, min_support, max_size
            )


def _count_itemsets(
    bitmaps: np.ndarray, offsets: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.zeros(len(sizes), dtype=np.int64)
    for size in np.unique(sizes):
        itemset_ids = np.flatnonzero(sizes == size)
        for batch in np.array_split(
            itemset_ids, math.ceil(len(itemset_ids) * bitmaps.shape[1] / WORDS_PER_STEP)
        ):
            intersections = bitmaps[codes[offsets[batch]]]
            for position in range(1, size):
                intersections &= bitmaps[codes[offsets[batch] + position]]
            counts[batch] = np.bitwise_count(intersections).sum(axis=1)
    return counts
