"""Item-based recommendations: each business a user rated adds a weighted vote to its neighbours' scores.

Each rating produces about ninety votes. They are shuffled as one array per rating and only exploded in the task that
aggregates them.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    desc,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from minespark.functions.arrays import (
    distinct_pairs,
    bottom_n_per_group,
    dictionary_encode,
)
from minespark.functions.numbers import round_to_nine_decimals
from minespark.operators.cooccurrence import Groups
from minespark.operators.ranking import top_n
from minespark.operators.skew import (
    fan_out_join,
    apply_in_blocks,
    num_partitions_for_entries,
)
from minespark.sources.scratch import materialize


def recommend(histories: Groups, neighbours: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unrated businesses.

    A candidate's score is the sum of ``weight * stars`` over the rated businesses that have it as a neighbour.
    """
    entry = struct(col("neighbour_id").alias("candidate"), "weight")
    # Add each business to its own list with weight -inf, to exclude it for users who have already rated it.
    self_entry = struct(
        col("business_id").alias("candidate"), lit(-math.inf).alias("weight")
    )
    entries = sort_array(array_append(collect_list(entry), self_entry)).alias("listed")
    neighbour_lists = materialize(
        neighbours.groupBy("business_id").agg(entries), "neighbour-lists"
    )
    # Score each short history in a single task. Partition the votes of long histories by candidate.
    result = _score_candidates_in_blocks(histories.short.rows, neighbour_lists, n)
    if histories.has_long:
        result = result.unionByName(
            _score_candidates(
                fan_out_join(histories.long.rows, neighbour_lists, "business_id"), n
            )
        )
    return result


def _score_candidates_in_blocks(
    ratings: DataFrame, neighbour_lists: DataFrame, n: int
) -> DataFrame:
    dtypes = dict(ratings.dtypes)
    candidates = col("listed.candidate")
    is_encoded = dtypes["business_id"] == "int"

    def score_block(block: pa.Table) -> pa.Table:
        def flatten(name: str) -> np.ndarray:
            return pc.list_flatten(block[name]).to_numpy()

        if is_encoded:
            ids = None
            codes = flatten("high").astype(np.int32) << 16 | (
                flatten("low").astype(np.int32) + 2**15
            )
        else:
            ids, codes = dictionary_encode(pc.list_flatten(block["candidate"]))
        (user_ids, user_codes), lengths = (
            dictionary_encode(block["user_id"]),
            pc.list_value_length(block["weight"]).to_numpy(),
        )
        user, candidate, pair_indices = distinct_pairs(
            np.repeat(user_codes, lengths), codes
        )
        sums = np.bincount(
            pair_indices,
            flatten("weight") * np.repeat(block["stars"].to_numpy(), lengths),
        )
        user = user[sums > 0]
        candidate = candidate[sums > 0]
        scores = np.floor(sums[sums > 0] * 1e9 + 0.5) / 1e9
        top_indices, ranks = bottom_n_per_group(user, -scores, n)
        business_ids = (
            candidate[top_indices] if is_encoded else ids.take(candidate[top_indices])
        )
        columns = [
            user_ids.take(user[top_indices]),
            ranks,
            business_ids,
            scores[top_indices],
        ]
        return pa.table(columns, ["user_id", "rank", "business_id", "score"])

    # Split codes into 16-bit halves for the shuffle: the high halves of a sorted list repeat and compress well.
    code_halves = [
        transform(candidates, lambda code: shiftright(code, 16).cast("short")).alias(
            "high"
        ),
        transform(
            candidates, lambda code: (code.bitwiseAND(0xFFFF) - 2**15).cast("short")
        ).alias("low"),
    ]
    packed = neighbour_lists.select(
        "business_id", "listed.weight", *(code_halves if is_encoded else [candidates])
    )
    max_length = neighbour_lists.agg(F.max(size("listed.weight"))).first()[0] or 1
    max_votes = ratings.count() * max_length
    projected = ratings.select("user_id", "business_id", "stars")
    joined = fan_out_join(
        projected,
        packed,
        "business_id",
        max_length,
        num_partitions_for_entries(ratings, max_votes),
    ).drop("business_id")
    schema = (
        "user_id {user_id}, rank int, business_id {business_id}, score double".format(
            **dtypes
        )
    )
    return apply_in_blocks(joined, "user_id", max_votes, score_block, schema)


def _score_candidates(ratings_with_neighbours: DataFrame, n: int) -> DataFrame:
    votes = ratings_with_neighbours.select("user_id", "stars", inline("listed"))
    totals = votes.groupBy("user_id", "candidate").agg(
        F.sum(col("weight") * col("stars")).alias("sum")
    )
    scores = totals.filter("sum > 0").select(
        "user_id",
        col("candidate").alias("business_id"),
        round_to_nine_decimals(col("sum")).alias("score"),
    )
    ranked = top_n(scores, ["user_id"], [desc("score"), "business_id"], n)
    return ranked.select("user_id", "rank", "business_id", "score")
