"""Detect near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Each vector is projected onto random
Gaussian directions, and each projection is shifted and quantised into cells. Several cell indices combine to form
the vector's bucket in one of many hash tables. Pairs that share a bucket are verified by exact cosine similarity.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from minespark.llm.batches import annotate, to_list_array, named
from minespark.llm.links import BLOCK_NODES, classes, verify_candidate_pairs
from minespark.llm.words import mix64
from minespark.operators.skew import skew_join
from minespark.sources.scratch import materialize

# Cell width, as a multiple of the distance between two vectors exactly at the similarity threshold.
_CELL_WIDTH = 5.0


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    projections: int = 16,
    seed: int = 0,
    block_nodes: int = BLOCK_NODES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (smallest id in its connected component) and ``kept`` flag.

    Rows are linked if they have the same label and dimension and their double-precision cosine similarity is at
    least ``threshold``. There are no false positives. The number of hash tables is chosen so that a pair exactly at
    the threshold is found with probability ``recall``. Closer pairs are more likely to be found, and identical
    vectors and duplicate rows always are. More ``projections`` per table reduce random collisions but require more
    tables: add one each time the largest label group doubles in size.

    A row is never linked if its label is null, or if its vector is null, zero or contains a null or non-finite value.
    A row with a null id is linked like any other, and is kept if its component has no non-null id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    vector = named(vector_col)
    group_key = xxhash64(named(label_col), size(vector))
    content_key = struct(
        xxhash64(group_key, vector).alias("high"),
        xxhash64(vector, group_key).alias("low"),
    )
    keyed_df = embeddings.select(
        named(id_col).alias("id"),
        when(
            named(label_col).isNotNull() & _is_finite_nonzero(vector), content_key
        ).alias("key"),
        struct(group_key.alias("space"), vector.alias("vector")).alias("payload"),
    )
    deduplicated_df = (
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            count("*").alias("weight"),
            F.min("id").alias("first_id"),
            first("payload").alias("payload"),
        )
    )
    num_tables = required_hash_tables(recall, projections)
    width = _CELL_WIDTH * math.sqrt(2 - 2 * threshold)
    hash_fn = partial(_lsh_buckets, num_tables, projections, width, seed)
    hashed_df = annotate(
        deduplicated_df, col("payload"), "buckets array<bigint>", hash_fn
    )
    nodes = materialize(
        hashed_df.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    payloads = nodes.select(
        "node", "weight", "payload", (8 * size("payload.vector")).alias("bytes")
    )
    buckets = nodes.select("node", explode("buckets").alias("bucket"))
    edges = verify_candidate_pairs(
        buckets,
        partial(payloads.join, on="node"),
        _within_angle,
        math.acos(threshold),
        block_nodes,
    )
    # Salt null join keys with a hash of the id to avoid skewing them into a single task.
    salted_key = struct(
        xxhash64("id").alias("high"), lit(None).cast("bigint").alias("low")
    )
    joined_df = skew_join(
        keyed_df.select("id", coalesce("key", salted_key).alias("key")),
        classes(nodes, edges),
        "key",
        "left",
    )
    component_id = coalesce("class_id", "id")
    return joined_df.select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def required_hash_tables(recall: float, projections: int) -> int:
    """Return the number of tables needed for two vectors at the threshold to collide with probability ``recall``."""
    tail = (
        2
        / (math.sqrt(2 * math.pi) * _CELL_WIDTH)
        * (1 - math.exp(-(_CELL_WIDTH**2) / 2))
    )
    collision_prob = math.erf(_CELL_WIDTH / math.sqrt(2)) - tail
    return math.ceil(math.log1p(-recall) / math.log1p(-(collision_prob**projections)))


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists(vector, isnull)
    )
    return is_finite & ((min_value != 0) | (max_value != 0))


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return the L2-normalised vectors, zero-padded to the largest dimension."""
    dimensions = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), dimensions.max()))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _lsh_buckets(
    tables: int, projections: int, width: float, seed: int, payloads: pa.StructArray
) -> list:
    group_keys, vectors = payloads.flatten()
    unit_vectors = _normalise_vectors(vectors)
    rng = np.random.default_rng(seed)
    shifts = rng.uniform(0, width, tables * projections)
    # Sample one dimension at a time, so a vector's projections do not depend on how much it is padded.
    directions = rng.standard_normal((unit_vectors.shape[1], tables * projections))
    cells = (
        np.floor((unit_vectors @ directions + shifts) / width)
        .astype(np.int64)
        .view(np.uint64)
    )
    buckets = mix64(group_keys.to_numpy().view(np.uint64))[:, None] + np.arange(
        tables, dtype=np.uint64
    )
    for projection_cells in np.split(cells, projections, axis=1):
        buckets = mix64(buckets) + projection_cells
    return [
        to_list_array(
            mix64(buckets).view(np.int64).ravel(),
            np.arange(len(unit_vectors) + 1) * tables,
        )
    ]


def _within_angle(
    payloads: pa.StructArray, left: slice, right: slice, angle: float
) -> np.ndarray:
    group_keys, vectors = payloads.flatten()
    group_keys = group_keys.to_numpy()
    unit_vectors = _normalise_vectors(vectors)
    # Rounding removes the floating-point error from converting a cosine to an angle and back.
    return (
        unit_vectors[left] @ unit_vectors[right].T >= round(math.cos(angle), 14)
    ) & (group_keys[left, None] == group_keys[right])
