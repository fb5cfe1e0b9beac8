"""Exact top-N unrated businesses per user from a non-negative factor model, without scoring all pairs.

A user's ranking of businesses depends only on the direction of the user's vector. Directions are grouped into
grid cells, and within a cell every business's score has a lower and an upper bound. A business dominated by
``d`` others cannot be in the top ``d`` of any user in the cell and is pruned. The grid is refined iteratively,
with each cell considering only its parent's candidates. Users then score the candidates left in their cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    transform,
    when,
)

from minespark.functions.ratings import PAIR
from minespark.functions.vectors import dot
from minespark.operators.als import FactorModel
from minespark.operators.ranking import top_n, with_position
from minespark.operators.skew import skew_join, repartition_small_input
from minespark.sources.scratch import materialize

# Number of times a cell is halved per iteration, divided among a direction's free axes.
GRID_REFINEMENTS = 4
# Refinement stops when the average cell has fewer users than this.
USERS_PER_CELL = 2000
MAX_STEPS = 5
# Score bounds are quantized into this many bins per unit of score, multiplied by the grid resolution.
SCORE_STEPS = 8
# Candidates are joined in tiers of this size, so only users with many ratings join to low-ranked candidates.
TIER = 8


def recommend(model: FactorModel, ratings: DataFrame, n: int) -> DataFrame:
    """Return (user_id, rank, business_id, score) for each user's top ``n`` dot products not in ``ratings``."""
    l1_norm = aggregate("factors", lit(0.0), lambda acc, x: acc + x)
    direction = transform(
        "factors", lambda x: when(l1_norm > 0, x / l1_norm).otherwise(1 / model.rank)
    )
    users = model.side("user").select(
        "user_id",
        col("factors").alias("taste"),
        direction.alias("direction"),
        # In the worst case, every business the user has rated outranks the unrated ones.
        (col("ratings") + n).alias("depth"),
    )
    cell_candidates, resolution = _build_candidates(
        users, model.side("business"), model.rank
    )

    tiers = explode(sequence(lit(0), floor((col("depth") - 1) / TIER))).alias("tier")
    user_tiers = users.select(
        "user_id", "taste", "depth", _grid_cell(resolution).alias("cell"), tiers
    )
    candidate_tiers = cell_candidates.withColumn("tier", floor(col("beaten_by") / TIER))
    candidates = skew_join(user_tiers, candidate_tiers, ["cell", "tier"]).filter(
        col("beaten_by") < col("depth")
    )
    score = dot(col("taste"), col("factors"), model.rank).alias("score")
    unrated = candidates.select(*PAIR, score).join(ratings, PAIR, "left_anti")
    recommendations = top_n(unrated, ["user_id"], [desc("score"), "business_id"], n)
    return recommendations.select("user_id", "rank", "business_id", "score")


def _build_candidates(
    users: DataFrame, businesses: DataFrame, rank: int
) -> tuple[DataFrame, int]:
    """Return the (cell, business_id, factors, beaten_by) candidates on the finest grid, and that grid's resolution."""
    # Score bounds cannot separate identical vectors, so break those ties by id up front.
    candidates = with_position(
        businesses.drop("ratings"), ["factors"], ["business_id"], "twins_ahead"
    )
    candidates = materialize(
        candidates.withColumn("cell", array_repeat(lit(0).cast("long"), rank))
    )
    user_count, resolution = users.count(), 0
    split_factor = 2 ** max(1, GRID_REFINEMENTS // max(1, rank - 1))
    for _ in range(MAX_STEPS):
        parent = _grid_cell(resolution).alias("cell")
        resolution = max(1, resolution) * split_factor
        cells = users.groupBy(parent, _grid_cell(resolution).alias("child")).agg(
            F.max("depth").alias("depth")
        )
        cells = materialize(cells, "cells")
        candidates = materialize(
            _refine_candidates(candidates, cells, resolution, rank), "shortlists"
        )
        if cells.count() * USERS_PER_CELL >= user_count:
            break
    return candidates, resolution


def _refine_candidates(
    candidates: DataFrame, cells: DataFrame, resolution: int, rank: int
) -> DataFrame:
    """Propagate each cell's candidates to its children, pruning those that cannot rank within a child's depth."""
    # A direction is the cell's lowest corner plus slack. The score is extreme when all slack falls on one axis.
    corner_score = dot(col("child"), col("factors"), rank)
    slack = resolution - sum(col("child")[axis] for axis in range(rank))
    bounds = {
        name: floor((corner_score + slack * extremum_fn("factors")) * SCORE_STEPS)
        for name, extremum_fn in (("lower", array_min), ("upper", array_max))
    }
    with_bounds = skew_join(
        repartition_small_input(candidates.drop("beaten_by")), cells, "cell"
    ).withColumns(bounds)

    # A cumulative histogram per cell gives the number of lower bounds above each score bin.
    unpivoted = with_bounds.unpivot("child", list(bounds), "bound", "step")
    histogram = unpivoted.groupBy("child", "step").agg(
        count_if(col("bound") == "lower").alias("lowers")
    )
    window = (
        Window.partitionBy("child")
        .orderBy(desc("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dominance_counts = histogram.select(
        "child", "step", F.sum("lowers").over(window)
    ).toDF("child", "upper", "above")
    within_depth = (
        dominance_counts.fillna(0, "above").join(cells, "child").filter("above < depth")
    )
    dominance_counts = materialize(
        within_depth.select(*dominance_counts.columns), "score-steps"
    )

    num_dominating = col("above") + col("twins_ahead")
    refined = skew_join(with_bounds, dominance_counts, ["child", "upper"]).filter(
        num_dominating < col("depth")
    )
    return refined.select(
        col("child").alias("cell"),
        "business_id",
        "factors",
        "twins_ahead",
        num_dominating.alias("beaten_by"),
    )


def _grid_cell(resolution: int) -> Column:
    return transform("direction", lambda component: floor(component * resolution))
