"""Cleaning and summarising ratings.

*Lines* are raw rating file rows, (line_id, user_id, business_id, stars), including invalid rows and duplicates.
*Ratings* are (user_id, business_id, stars) with one valid row per pair. *Events* are rows of the feed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from minespark.functions.ratings import (
    DEFAULT_STARS,
    PAIR,
    clip,
    has_ids,
    is_valid_event,
    is_valid_rating,
)
from minespark.operators.ranking import with_position
from minespark.operators.skew import skew_join_all
from minespark.sources.scratch import materialize

ID_COLUMNS = {"user": "user_id", "business": "business_id"}
# A HyperLogLog sketch of raters uses at most 2 ** 13 bytes, with a typical relative error of about 1%.
SKETCH_BITS = 13
# The ``basis`` values of predictions for unknown users.
COLD_START_BASES = ("business", "default")


def valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_valid_rating())


def current_ratings(lines: DataFrame) -> DataFrame:
    """Deduplicate to the last valid rating for each (user, business) pair."""
    return (
        valid_lines(lines).groupBy(*PAIR).agg(max_by("stars", "line_id").alias("stars"))
    )


def get_latest_events(feed: DataFrame) -> DataFrame:
    """Return each pair's latest valid event by ``rated_at``, then ``event_id``. Also supports streaming input."""
    latest = F.max(struct("rated_at", "event_id", "stars")).alias("event")
    pairs = feed.filter(is_valid_event()).groupBy(*PAIR).agg(latest)
    return pairs.select(*PAIR, "event.event_id", "event.stars", "event.rated_at")


def upsert_ratings(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ratings with each pair's latest event upserted."""
    events = get_latest_events(feed).select(*PAIR, col("stars").alias("newer"))
    return ratings.join(events, PAIR, "full").select(
        *PAIR, coalesce("newer", "stars").alias("stars")
    )


def mean_stars(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(
        count("*").alias("ratings"), avg("stars").alias("mean_stars")
    )


def histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into one record. For export only, since record size grows with the history."""
    grouped = ratings.groupBy("user_id").agg(
        sort_array(collect_list(struct("business_id", "stars"))).alias("history"),
        count("*").alias("ratings"),
        avg("stars").alias("mean_stars"),
    )
    businesses = col("history.business_id").alias("businesses")
    return grouped.select(
        "user_id", businesses, "history.stars", "ratings", "mean_stars"
    )


def mean_tables(ratings: DataFrame) -> dict[str, DataFrame]:
    """Return the ``user_mean`` and ``business_mean`` lookup tables, indexed by join key."""
    return {
        key: ratings.groupBy(key).agg(avg("stars").alias(f"{kind}_mean"))
        for kind, key in ID_COLUMNS.items()
    }


def predict_with_mean_fallback(df: DataFrame, **estimates) -> DataFrame:
    """Add ``prediction`` and its ``basis`` to a DataFrame already joined with the ``mean_tables``.

    Use the first non-null value among the named ``estimates``, falling back to the user mean, the business
    mean and finally the midpoint of the rating scale.
    """
    candidates = estimates | {
        "user": col("user_mean"),
        "business": col("business_mean"),
        "default": lit(DEFAULT_STARS),
    }
    basis = coalesce(
        *(when(estimate.isNotNull(), name) for name, estimate in candidates.items())
    )
    return df.withColumns(
        {"prediction": clip(coalesce(*candidates.values())), "basis": basis}
    )


def cold_start_status(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``status`` and ``pair_seen``, indicating whether the user, business and pair appear in ``ratings``."""
    seen_pairs = ratings.select(*PAIR, lit(True).alias("pair_seen"))
    known_ids = {
        key: ratings.select(key, lit(True).alias(kind)).distinct()
        for kind, key in ID_COLUMNS.items()
    }
    flagged = skew_join_all(df, {tuple(PAIR): seen_pairs, **known_ids}, "left")
    is_known_user = col("user")
    is_known_business = col("business")
    status = (
        when(is_known_user & is_known_business, "warm")
        .when(is_known_business, "cold_user")
        .when(is_known_user, "cold_business")
        .otherwise("cold_both")
    )
    return flagged.select(
        *df.columns, status.alias("status"), isnotnull("pair_seen").alias("pair_seen")
    )


def quality_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count each file's invalid rows, distinct users, businesses and pairs, duplicates, and train/test overlap."""
    lines = train.withColumn("in_train", lit(True)).unionByName(
        test.withColumn("in_train", lit(False))
    )
    sources = {"train": col("in_train"), "test": ~col("in_train")}
    source_flags = [
        bool_or(in_source).alias(name) for name, in_source in sources.items()
    ]
    pairs = materialize(valid_lines(lines).groupBy(*PAIR).agg(*source_flags), "pairs")

    def count_by_source(df: DataFrame, **conditions) -> DataFrame:
        """Count rows matching each condition as (source, measure, n). ``df`` needs a flag column per source."""
        metrics = (
            struct(lit(source), lit(measure), count_if(col(source) & condition))
            for source in sources
            for measure, condition in conditions.items()
        )
        return (
            df.agg(array(*metrics).alias("cells"))
            .select(inline("cells"))
            .toDF("source", "measure", "n")
        )

    def deduplicate_by(key: str) -> DataFrame:
        return pairs.groupBy(key).agg(*(bool_or(name).alias(name) for name in sources))

    match_all = lit(True)
    counts = (
        count_by_source(
            lines.withColumns(sources),
            total_rows=match_all,
            null_ids=~has_ids(),
            bad_stars=has_ids() & ~is_valid_rating(),
        )
        .union(count_by_source(deduplicate_by("user_id"), users=match_all))
        .union(count_by_source(deduplicate_by("business_id"), businesses=match_all))
        .union(
            count_by_source(
                pairs, pairs=match_all, shared_pairs=col("train") & col("test")
            )
        )
    )
    count_cols = ["total_rows", "null_ids", "bad_stars", "users", "businesses", "pairs"]
    report = (
        counts.groupBy("source")
        .pivot("measure", [*count_cols, "shared_pairs"])
        .sum("n")
    )
    duplicate_count = expr("total_rows - null_ids - bad_stars - pairs").alias("repeats")
    return report.select("source", *count_cols, duplicate_count, "shared_pairs")


def unpivot_ids(df: DataFrame) -> DataFrame:
    """Unpivot the user and business ids into (kind, id) rows, dropping nulls."""
    ids = df.select(*(col(key).alias(kind) for kind, key in ID_COLUMNS.items()))
    return ids.unpivot([], list(ID_COLUMNS), "kind", "id").filter(col("id").isNotNull())


def build_id_mapping(lines: DataFrame) -> DataFrame:
    """Return (kind, id, code), indexing users and businesses separately from 0 in code point order."""
    return with_position(unpivot_ids(lines).distinct(), ["kind"], ["id"], "code")


def encode_ids(lines: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace the ids with ``user_code`` and ``business_code``. A null id gets a null code."""
    return _map_ids(lines, id_mapping, "id", "code")


def decode_ids(encoded: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Restore the original ids, reversing ``encode_ids``."""
    return _map_ids(encoded, id_mapping, "code", "id")


def rater_sketches(lines: DataFrame) -> DataFrame:
    """Return each business's valid row count and a HyperLogLog sketch of its raters."""
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("sketch")
    return (
        valid_lines(lines)
        .groupBy("business_id")
        .agg(count("*").alias("rating_rows"), sketch)
    )


def merge_rater_sketches(sketches: DataFrame) -> DataFrame:
    """Merge each business's sketches into a total row count and an approximate distinct rater count."""
    raters = hll_sketch_estimate(hll_union_agg("sketch")).alias("raters")
    return sketches.groupBy("business_id").agg(
        F.sum("rating_rows").alias("rating_rows"), raters
    )


def _map_ids(
    df: DataFrame, id_mapping: DataFrame, source: str, target: str
) -> DataFrame:
    renames = {f"{kind}_{source}": f"{kind}_{target}" for kind in ID_COLUMNS}
    lookups = {
        old: id_mapping.filter(col("kind") == kind).select(
            col(source).alias(old), col(target).alias(new)
        )
        for kind, (old, new) in zip(ID_COLUMNS, renames.items(), strict=True)
    }
    return skew_join_all(df, lookups, "left").select(
        *(renames.get(name, name) for name in df.columns)
    )
