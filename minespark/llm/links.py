"""Exact verification and clustering of hash bucket candidates, without materializing candidate pairs.

Each node is assigned a pivot (the ``home`` column), the minimum node it shares a bucket with, so near-duplicates
are grouped together no matter how many buckets they share. Pivot groups are split into blocks of bounded size.
Two blocks that share a bucket form a tile, which a single task compares as a matrix, returning a count and one
edge per node. Each pair belongs to exactly one tile, so no link is counted twice.

In an oversized group, all nodes within half the radius of the pivot are linked to each other by the triangle
inequality. Links in such a clique are counted without pairwise comparison, so even a very large group of
near-duplicates takes linear time.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from minespark.llm.components import connected_components
from minespark.operators.skew import skew_join
from minespark.session import get_full_parallelism
from minespark.sources.scratch import materialize

BLOCK_NODES = 1000
BLOCK_BYTES = 4 << 20

_TILE = ["first_group", "first_part", "second_group", "second_part"]

# Takes a tile's payloads, two slices and a radius; returns a mask of the pairs within that radius under some metric.
Within = Callable[[pa.Array, slice, slice, float], np.ndarray]


def verify_candidate_pairs(
    node_buckets: DataFrame,
    with_payload: Callable[[DataFrame], DataFrame],
    within: Within,
    radius: float,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Verify every pair of ``node`` values that share a ``bucket`` in ``node_buckets``, which must be materialized.

    ``with_payload`` adds three columns to a DataFrame of nodes: ``payload``, its size in ``bytes``, and ``weight``,
    the number of rows the node represents. The result may have multiple rows per linked ``node``: their ``links``
    sum to the total weight of its neighbours, and their ``root`` values connect it to its component.
    """
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("home"), count("*").alias("nodes")
    )
    candidates = skew_join(node_buckets, buckets.filter("nodes > 1"), "bucket")
    node_pivots = candidates.groupBy("node").agg(
        F.min("home").alias("home"), collect_list("bucket").alias("buckets")
    )
    clamped_bytes = least(
        greatest("bytes", lit(BLOCK_BYTES // block_nodes)), lit(BLOCK_BYTES)
    )
    members = materialize(
        with_payload(materialize(node_pivots, "homes")).withColumn(
            "bytes", clamped_bytes
        ),
        "members",
    )
    cliques = materialize(
        _find_cliques(members, partial(_check_tiles, within, radius / 2)), "cliques"
    )
    grouped = members.select("node", "home", "buckets", "bytes").join(
        cliques.select("node", "root"), "node", "left"
    )
    # Clique members get the odd group id 2 * home + 1; the pivot's remaining nodes get the even id 2 * home.
    grouped = grouped.withColumn(
        "group", 2 * col("home") + col("root").isNotNull().cast("bigint")
    )
    blocks = skew_join(grouped, _count_blocks(grouped, "group"), "group").select(
        "node", "buckets", "group", "parts", _block_id()
    )
    tile_links = _check_tiles(
        within,
        radius,
        members.join(_assign_tiles(materialize(blocks, "blocks")), "node"),
    )
    clique_weights = cliques.groupBy("root").agg(F.sum("weight").alias("total"))
    clique_links = skew_join(cliques, clique_weights, "root").withColumn(
        "links", col("total") - col("weight")
    )
    return materialize(
        tile_links.unionByName(clique_links.select(tile_links.columns)), "links"
    )


def classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``key``, ``n_links``, ``class_id`` and ``leads`` for each node with links or exact duplicates.

    ``nodes`` must have ``key``, ``node``, ``weight`` and ``first_id`` columns. ``class_id`` is the minimum
    ``first_id`` in the cluster, and ``leads`` marks the cluster's canonical node.
    """
    roots = connected_components(links.select("node", "root"))
    links_and_roots = links.select("node", "links").unionByName(
        roots, allowMissingColumns=True
    )
    node_stats = links_and_roots.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    linked_nodes = nodes.join(node_stats, "node", "left").select(
        "key",
        "first_id",
        (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"), "related")
    canonical = F.min(struct(col("first_id").isNull(), "first_id", "key")).alias(
        "first"
    )
    clusters = skew_join(
        linked_nodes, linked_nodes.groupBy("root").agg(canonical), "root"
    ).select(
        "key",
        "n_links",
        col("first.first_id").alias("class_id"),
        (col("first.key") == col("key")).alias("leads"),
    )
    return materialize(clusters, "classes")


def _count_blocks(df: DataFrame, group_col: str) -> DataFrame:
    """Return the number of blocks to split each group into."""
    return df.groupBy(group_col).agg(ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts"))


def _block_id() -> Column:
    return pmod(xxhash64("node"), "parts").alias("part")


def _find_cliques(
    members: DataFrame, check_tiles: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``node``, ``weight`` and ``root`` (the pivot) for nodes in oversized groups that match their pivot."""
    oversized = materialize(
        _count_blocks(members, "home").filter("parts > 1"), "crowded"
    )

    def assign_tile(block_id: Column, side: int) -> Column:
        return _tile_assignment(
            struct(col("home"), lit(-1).cast("bigint")),
            struct(col("home"), block_id),
            lit(side),
        )

    candidates = skew_join(members, oversized, "home").withColumn(
        "visits", array(assign_tile(_block_id(), 1))
    )
    pivots = members.withColumn("home", col("node")).join(oversized, "home")
    pivots = pivots.withColumn(
        "visits",
        transform(_all_block_ids("parts"), lambda block_id: assign_tile(block_id, 0)),
    )
    matches = (
        check_tiles(candidates.unionByName(pivots))
        .select("node", "weight", "root")
        .dropDuplicates(["node", "root"])
    )
    # A pivot may itself be assigned to a smaller pivot, in which case it is excluded from its own clique.
    return matches.join(
        candidates.select("node", col("home").alias("root")), ["node", "root"], "semi"
    )


def _assign_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each node one tile (in ``visits``) per block of every group it shares a bucket with, except its clique."""
    node_buckets = blocks.withColumn("bucket", explode("buckets")).drop("buckets")
    bucket_groups = node_buckets.select(
        "bucket", col("group").alias("other"), col("parts").alias("other_parts")
    ).distinct()
    candidates = skew_join(node_buckets, bucket_groups, "bucket").filter(
        "group != other OR group % 2 = 0"
    )
    candidates = candidates.select(
        "node", "group", "part", "other", "other_parts"
    ).distinct()
    block = struct("group", "part")

    def assign_tile(block_id: Column) -> Column:
        other = struct(col("other").alias("group"), block_id.alias("part"))
        return _tile_assignment(
            least(block, other), greatest(block, other), (block > other).cast("int")
        )

    return candidates.select(
        "node", transform(_all_block_ids("other_parts"), assign_tile).alias("visits")
    )


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)


def _tile_assignment(left_block: Column, right_block: Column, side: Column) -> Column:
    """Build a struct with the tile key for two blocks and the side of the tile that the node belongs to."""
    blocks = [
        block.cast("struct<group: bigint, part: bigint>")
        for block in (left_block, right_block)
    ]
    fields = [block[field] for block in blocks for field in ("group", "part")]
    return struct(*map(Column.alias, fields, _TILE), side.alias("side"))


def _check_tiles(within: Within, radius: float, visitors: DataFrame) -> DataFrame:
    exploded = visitors.select("node", "weight", "payload", inline("visits"))
    tiles = exploded.repartition(
        get_full_parallelism(exploded), *_TILE
    ).sortWithinPartitions(*_TILE, "side")
    check_partition = partial(_check_partition, within, radius)
    return tiles.mapInArrow(
        check_partition, "node bigint, weight bigint, links bigint, root bigint"
    )


def _check_partition(
    within: Within, radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in _iter_complete_tiles(batches):
        node, weight, side = (
            batch[name].to_numpy() for name in ("node", "weight", "side")
        )
        same_block = pc.and_(
            *(pc.equal(batch[a], batch[b]) for a, b in zip(_TILE, _TILE[2:]))
        ).to_numpy(False)
        payloads = batch["payload"]
        links = np.zeros(len(node), np.int64)
        root = node.copy()
        for start, end in zip(bounds, bounds[1:]):
            tile = slice(start, end)
            n_left = end - start - int(side[start:end].sum())
            left = slice(0, n_left)
            right = slice(0 if same_block[start] else n_left, end - start)
            if n_left == 0 or right.start == right.stop or end - start == 1:
                continue
            adjacency = within(payloads[tile], left, right, radius)
            if same_block[start]:
                np.fill_diagonal(adjacency, False)
            if adjacency.any():
                links[tile][left], links[tile][right] = (
                    adjacency @ weight[tile][right],
                    weight[tile][left] @ adjacency,
                )
                _propagate_min_labels(root[tile][left], root[tile][right], adjacency)
        result = pa.RecordBatch.from_arrays(
            [node, weight, links, root], ["node", "weight", "links", "root"]
        )
        yield result.filter(links > 0)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches with their tile boundaries, buffering the last tile since it may continue in the next batch."""
    buffered = None
    for batch in batches:
        batch = pa.concat_batches([buffered, batch]) if buffered else batch
        keys = np.column_stack([batch[name] for name in _TILE])
        starts = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        yield batch[: starts[-1]], starts
        buffered = batch[starts[-1] :]
    if buffered:
        yield buffered, [0, buffered.num_rows]


def _propagate_min_labels(
    left_labels: np.ndarray, right_labels: np.ndarray, adjacency: np.ndarray
) -> None:
    """Update each node's label in place to the minimum label of its connected component within the tile."""
    rows, columns = np.nonzero(adjacency)
    while (left_labels[rows] != right_labels[columns]).any():
        np.minimum.at(left_labels, rows, right_labels[columns])
        np.minimum.at(right_labels, columns, left_labels[rows])
