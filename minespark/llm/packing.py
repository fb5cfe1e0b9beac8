"""Best-fit bin packing of chunks into training sequences, in bulk-synchronous iterations.

Each iteration orders the pending chunks and the gaps (free space in open sequences) by descending size. In that
order, each gap is pushed onto a stack and each chunk pops the top one: the smallest gap that fits and has not been
taken by an earlier chunk. The stack is never materialized. Its depth at each row is a prefix sum over ranges of
the ordered rows, and a chunk's gap is the preceding row at the same depth.

A gap that fits several of the longest chunks gets one slot for each, so gaps shrink geometrically and any corpus
packs in about ten iterations. Only per-range counts are collected to the driver, and the loop carries no token data.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from minespark.llm.batches import lengths_to_offsets, unique_column_name
from minespark.session import get_full_parallelism
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

# Row kinds in the packing state. The values matter: a gap must sort before a chunk of the same size.
_GAP, _WAITING, _PLACED = 0, 1, 2

Counts = dict[tuple[int, int], int]


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Raises ValueError if a length is null or not between 1 and ``capacity``. Rows of equal length, including
    duplicates, each get their own position. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = chunks.sparkSession
    id_col = unique_column_name(chunks, "id")
    with_ids = chunks.drop("sequence_id", "offset").withColumn(
        id_col, monotonically_increasing_id()
    )
    materialized = materialize(with_ids, "pieces")
    state = materialized.select(
        lit(_WAITING), col("length").cast("bigint"), id_col
    ).toDF("kind", "size", "id")
    counts, n_sequences = _count_by_kind_and_size(state), 0
    if any(size is None or not 1 <= size <= capacity for _, size in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    placements = [
        create_small_dataframe(
            spark, [], "id bigint, sequence_id bigint, offset bigint"
        )
    ]
    while any(kind == _WAITING for kind, _ in counts):
        if n_new := _sequences_to_open(counts, capacity):
            new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
                lit(_GAP), lit(capacity).cast("bigint"), "id"
            )
            state = state.union(new_gaps)
            n_sequences = n_sequences + n_new
            counts[_GAP, capacity] = counts.get((_GAP, capacity), 0) + n_new
        updated = materialize(
            _update_gaps(
                _match_pieces_to_gaps(_with_stack_depth(state, counts)), capacity
            ),
            "packing",
        )
        placements.append(
            updated.filter(col("kind") == _PLACED).select("id", "sequence_id", "offset")
        )
        state = updated.filter(col("kind") != _PLACED).select("kind", "size", "id")
        counts = _count_by_kind_and_size(state)
    return materialized.join(
        reduce(DataFrame.union, placements).withColumnRenamed("id", id_col), id_col
    ).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its ``length``, ``ids`` and chunk start ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate("parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    return grouped.select(
        "sequence_id", "length", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _count_by_kind_and_size(state: DataFrame) -> Counts:
    """Collect row counts by kind and size. The result has at most ``2 * capacity`` entries."""
    return {
        (kind, size): count
        for kind, size, count in state.groupBy("kind", "size").count().collect()
    }


def _sequences_to_open(counts: Counts, capacity: int) -> int:
    """Return a lower bound on the new sequences needed for the longer pending chunks, by chunk or token count."""
    sizes, (gaps, pending) = np.arange(capacity + 1), np.zeros(
        (2, capacity + 1), np.int64
    )
    for (kind, size), count in counts.items():
        (gaps if kind == _GAP else pending)[size] = count
    lengths, lower_bound = np.flatnonzero(pending), 0
    # Ignore shorter chunks for now, since they may fit in the gaps left by longer ones.
    for length in lengths[capacity // lengths < 2 * (capacity // lengths[-1])]:
        excess = (pending - gaps)[length:]
        token_bound = -(-(excess @ sizes[length:]) // capacity)
        count_bound = -(-(excess @ (sizes[length:] // length)) // (capacity // length))
        lower_bound = max(lower_bound, int(token_bound), int(count_bound))
    return lower_bound


def _with_stack_depth(state: DataFrame, counts: Counts) -> DataFrame:
    """Return one row per chunk and gap slot with its stack ``depth``, dropping gaps too small for any chunk."""
    spark = state.sparkSession
    lengths = [size for kind, size in counts if kind == _WAITING]
    min_length = min(lengths)
    max_length = max(lengths)
    # Each range holds one size, and skewed sizes span several. No sampling is used, so retries are deterministic.
    rows_per_range = math.ceil(sum(counts.values()) / get_full_parallelism(state))
    splits = [
        (kind, size, math.ceil(count / rows_per_range))
        for (kind, size), count in counts.items()
        if size >= min_length
    ]
    salted = state.join(
        broadcast(
            create_small_dataframe(spark, splits, "kind int, size bigint, parts bigint")
        ),
        ["kind", "size"],
    )
    salted = salted.withColumn("part", pmod(xxhash64("id"), "parts"))
    keys = ["size", "kind", "part"]
    schema = (
        "size bigint, kind int, part bigint, base bigint, step bigint, floor bigint"
    )
    ranges = create_small_dataframe(
        spark,
        _range_stack_depths(salted.groupBy(keys).count().collect(), max_length),
        schema,
    )
    rank = row_number().over(Window.partitionBy(keys).orderBy("id")) - 1
    ranked = salted.join(broadcast(ranges), keys).withColumn(
        "before", col("base") + col("step") * rank
    )
    # Skip slots that are never popped, except the first, which keeps the gap in the state.
    first_used_slot = least(greatest(col("floor") - col("before") + 1, lit(1)), "step")
    slots = when(
        col("kind") == _GAP,
        array_union(array(lit(1)), sequence(first_used_slot, "step")),
    )
    return ranked.withColumn("slot", explode(slots.otherwise(array(lit(0))))).select(
        "kind", "size", "id", "slot", (col("before") + col("slot")).alias("depth")
    )


def _range_stack_depths(ranges: list[Row], max_length: int) -> list[tuple]:
    """Return each range's starting stack depth, depth change per row, and minimum subsequent depth."""
    ranges = sorted(ranges, key=lambda row: (-row.size, row.kind, row.part))
    deltas = [
        max(1, row.size // max_length) if row.kind == _GAP else -1 for row in ranges
    ]
    depths = lengths_to_offsets(
        [delta * row["count"] for row, delta in zip(ranges, deltas, strict=True)]
    )
    min_depths = np.minimum.accumulate(depths[:0:-1])[::-1]
    return [
        (*row[:3], *stats)
        for row, *stats in zip(ranges, depths.tolist(), deltas, min_depths.tolist())
    ]


def _match_pieces_to_gaps(stack_entries: DataFrame) -> DataFrame:
    """Assign a ``sequence_id`` to each gap and chunk, or null for chunks with no available gap.

    Each depth partition holds at most one gap and one chunk of each size, regardless of skew.
    """
    depth_window = Window.partitionBy("depth").orderBy(desc("size"), "kind")
    gap_id = when(col("kind") == _GAP, col("id"))
    matched = stack_entries.withColumn(
        "sequence_id", coalesce(gap_id, lag(gap_id).over(depth_window))
    )
    return matched.filter("slot <= 1").select("kind", "size", "id", "sequence_id")


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's matched chunks and subtract their sizes from its gap."""
    is_gap = col("kind") == _GAP
    is_unmatched = col("sequence_id").isNull()
    window = Window.partitionBy(coalesce("sequence_id", -1 - col("id"))).orderBy(
        "kind", desc("size"), "id"
    )
    free_space = F.sum(when(is_gap, col("size")).otherwise(-col("size")))
    free_before = free_space.over(window.rowsBetween(Window.unboundedPreceding, -1))
    free_remaining = free_space.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched.select(
        when(is_gap | is_unmatched, col("kind")).otherwise(_PLACED).alias("kind"),
        when(is_gap, free_remaining).otherwise(col("size")).alias("size"),
        "id",
        "sequence_id",
        (capacity - free_before).alias("offset"),
    )
