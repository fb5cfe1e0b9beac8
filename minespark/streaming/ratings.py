"""Incrementally maintain tables from rating events that may be late, duplicated or out of order.

Late events are never dropped, so these streams set no watermark and their state grows with the number of
distinct keys. State is therefore kept on disk, in Spark's RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from minespark.functions.ratings import PAIR, is_valid_event, utc_day
from minespark.operators.rating_updates import RatingUpdate, initial_ratings
from minespark.operators.ratings import get_latest_events
from minespark.plans.ratings import load_training_ratings
from minespark.sources.scratch import new_scratch_path
from minespark.sources.store import TableStore, Upsert
from minespark.sources.tables import stream_table
from minespark.streaming.runner import stream_to_store, with_trigger

# Fits any double on the star scale, so retracting a revised rating from a sum leaves no rounding error.
_STARS_DECIMAL_TYPE = "decimal(28, 16)"


def deduplicate_valid_events(feed: DataFrame) -> DataFrame:
    """Drop invalid events, deduplicate by ``event_id`` and add the UTC ``day`` of each rating."""
    return (
        feed.filter(is_valid_event())
        .dropDuplicates(["event_id"])
        .withColumn("day", utc_day(col("rated_at")))
    )


def maintain_latest_ratings(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid event (by event time) for each user and business into the ``ratings`` table."""
    return stream_to_store(
        get_latest_events(feed),
        store,
        lambda batch: {"ratings": Upsert(batch, PAIR)},
        "update",
        every,
    )


def quarantine_invalid_events(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append events with a missing ID, a missing timestamp or invalid stars to a Parquet folder."""
    writer = feed.filter(~is_valid_event()).writeStream.format("parquet")
    return with_trigger(writer, every).start(
        folder, checkpointLocation=f"{folder}/_progress"
    )


def maintain_business_means(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``ratings`` and ``means`` tables of a store initialized by ``seed_business_means``.

    Each batch adds its new stars to each business's running sum and subtracts the ones they replace, so a
    popular business's full history is never re-aggregated.
    """

    def process_batch(batch: DataFrame) -> dict:
        update = RatingUpdate(store, batch)
        deltas = _to_rating_deltas(update.ratings, "stars", 1).union(
            _to_rating_deltas(update.ratings, "previous_stars", -1)
        )
        stored_means = store.read(
            "means", matching=update.ratings.select("business_id").distinct()
        )
        means = _aggregate_rating_deltas(
            deltas.union(stored_means.select(*deltas.columns))
        )
        return {"ratings": update.change, "means": Upsert(means, ["business_id"])}

    return stream_to_store(feed, store, process_batch, every=every)


def seed_business_means(ratings: DataFrame, store: TableStore) -> None:
    means = _aggregate_rating_deltas(_to_rating_deltas(ratings, "stars", 1))
    store.commit(ratings=initial_ratings(ratings), means=Upsert(means, ["business_id"]))


def maintain_daily_ratings(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts and mean stars per business and day in ``days``. Late events update their rating day."""
    keys = ["business_id", "day"]
    daily_stats = (
        deduplicate_valid_events(feed)
        .groupBy(*keys)
        .agg(count("*").alias("events"), avg("stars").alias("mean_stars"))
    )
    return stream_to_store(
        daily_stats, store, lambda batch: {"days": Upsert(batch, keys)}, "update", every
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feed's latest rating per user and business. Invalid events go to ``<output>/quarantine``."""
    store = TableStore(spark, output or new_scratch_path(spark, "latest-ratings"))
    feed = stream_table(spark, data_dir, "rating_feed")
    quarantine_query = quarantine_invalid_events(feed, f"{store.path}/quarantine")
    try:
        maintain_latest_ratings(feed, store).awaitTermination()
    finally:
        quarantine_query.awaitTermination()
    schema = "user_id string, business_id string, event_id bigint, stars double, rated_at timestamp"
    return store.read_or_empty("ratings", schema)


def stream_business_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each business's rating count and mean, seeded from the training data and updated from the feed."""
    store = TableStore(spark, output or new_scratch_path(spark, "business-means"))
    if "means" not in store:
        seed_business_means(load_training_ratings(spark, data_dir), store)
    maintain_business_means(
        stream_table(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.read("means").drop("star_sum")


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feed's event count and mean stars per business and UTC rating day."""
    store = TableStore(spark, output or new_scratch_path(spark, "daily-ratings"))
    maintain_daily_ratings(
        stream_table(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return store.read_or_empty(
        "days", "business_id string, day date, events bigint, mean_stars double"
    )


def _to_rating_deltas(ratings: DataFrame, stars_column: str, sign: int) -> DataFrame:
    """Convert non-null ``stars_column`` values to count and sum deltas. ``sign`` is 1 to add or -1 to retract."""
    delta = (col(stars_column) * sign).cast(_STARS_DECIMAL_TYPE).alias("star_sum")
    return ratings.filter(isnotnull(stars_column)).select(
        "business_id", lit(sign).alias("ratings"), delta
    )


def _aggregate_rating_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy("business_id").agg(
        *(F.sum(name).alias(name) for name in ("ratings", "star_sum"))
    )
    return sums.withColumn(
        "mean_stars", try_divide(col("star_sum").cast("double"), "ratings")
    )
