"""Hash-partition baskets into bounded-size chunks, which tasks use to mine and count itemsets.

Each chunk is one row containing a bitmap per item, with a bit per basket. Counting an itemset's support takes a
bitwise AND and a popcount, so the subsets of a basket are never enumerated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from minespark import limits
from minespark.operators.baskets import Baskets

WORD_BITS = 64


def collect_frequent_items(baskets: Baskets, min_rows: int) -> pa.Array | None:
    """Return the items in at least ``min_rows`` rows, most frequent first, or None if over the broadcast limit."""
    items = baskets.commonest_items.filter(pc.field("count") >= min_rows)[
        "item"
    ].combine_chunks()
    return items if len(items) <= limits.BROADCAST_ITEMS.of(baskets.rows) else None


def build_bitmap_chunks(
    baskets: Baskets, items: pa.Array, chunk_count: int
) -> DataFrame:
    """Return one row per chunk with the bitmaps of ``items``, in order. Other items are dropped before any shuffle."""
    item_count = len(items)
    codes = pa.table({"item": items, "code": np.arange(item_count, dtype=np.int32)})
    encoded = baskets.rows.join(
        broadcast(baskets.rows.sparkSession.createDataFrame(codes)), "item"
    )
    # Aggregating rows into bitmasks before the shuffle reduces even the largest basket to a few 64-bit words.
    masks = encoded.groupBy("basket", expr(f"code div {WORD_BITS}").alias("word")).agg(
        bit_or(expr(f"shiftleft(1L, code % {WORD_BITS})")).alias("mask")
    )

    def pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunk := list(batches):
            yield pa.record_batch(
                {
                    "bitmaps": [
                        _transpose_masks(pa.concat_batches(chunk), item_count).tobytes()
                    ]
                }
            )

    chunk_id = pmod(xxhash64("basket"), lit(chunk_count)).cast("int")
    return masks.repartitionById(chunk_count, chunk_id).mapInArrow(
        pack_bitmaps, "bitmaps binary"
    )


def min_chunk_count(baskets: Baskets, item_count: int) -> int:
    bitmap_bytes = baskets.estimated_count * math.ceil(item_count / WORD_BITS) * 8
    return max(1, math.ceil(bitmap_bytes / limits.CHUNK_BYTES.of(baskets.rows)))


def default_parallelism(baskets: Baskets) -> int:
    return baskets.rows.sparkSession.sparkContext.defaultParallelism


def unpack_bitmaps(
    batches: Iterator[pa.RecordBatch], item_count: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in batch["bitmaps"]:
            yield np.frombuffer(chunk.as_buffer(), dtype=np.uint64).reshape(
                item_count, -1
            )


def _transpose_masks(masks: pa.RecordBatch, item_count: int) -> np.ndarray:
    """Transpose (basket, word, mask) rows, with a bit per item, into one bitmap per item, with a bit per basket."""
    baskets = masks["basket"].dictionary_encode()
    padded_count = math.ceil(len(baskets.dictionary) / WORD_BITS) * WORD_BITS
    basket_masks = np.zeros(
        (math.ceil(item_count / WORD_BITS), padded_count), dtype=np.int64
    )
    basket_masks[masks["word"].to_numpy(), baskets.indices.to_numpy()] = masks[
        "mask"
    ].to_numpy()
    bit_positions = (divmod(code, WORD_BITS) for code in range(item_count))
    return np.stack(
        [
            np.packbits((basket_masks[word] >> bit).astype(np.uint8) & 1)
            for word, bit in bit_positions
        ]
    )
