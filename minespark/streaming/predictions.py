"""Score streaming ratings with a stored item-based model to monitor its daily prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt
from pyspark.sql.streaming import StreamingQuery

from minespark.functions.ratings import PAIR
from minespark.operators import itemcf
from minespark.operators.evaluation import absolute_error
from minespark.operators.ratings import COLD_START_BASES
from minespark.plans.ratings import load_training_ratings
from minespark.sources.scratch import materialize, new_scratch_path
from minespark.sources.store import Append, Replace, TableStore
from minespark.sources.tables import stream_table
from minespark.streaming.ratings import deduplicate_valid_events
from minespark.streaming.runner import stream_to_store, materialize_batch


def seed_model(ratings: DataFrame, store: TableStore) -> None:
    """Store the ratings twice, bucketed by user and by business, since batches look them up by both keys."""
    store.commit(
        histories=Replace(ratings, "user_id", is_copy=True),
        raters=Replace(ratings.select(*PAIR), "business_id", is_copy=True),
    )


def maintain_prediction_errors(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Score each event once, maintaining ``predictions`` and the daily totals in ``days``.

    The store must be initialized by ``seed_model``. A batch reads only the histories of its own users and of users
    who rated its businesses, which contain every rating needed to compute its weights and means.
    """

    def process_batch(batch: DataFrame) -> dict:
        events = materialize_batch(batch, store)
        raters = store.read("raters", matching=events.select("business_id")).select(
            "user_id"
        )
        user_ids = materialize(
            raters.union(events.select("user_id")).distinct(), "touched-users"
        )
        histories = itemcf.user_histories(
            materialize(store.read("histories", matching=user_ids), "histories")
        )
        predictions = itemcf.predict(histories, events).drop("neighbours")
        predictions = materialize(predictions, "predictions")
        metrics = predictions.select(
            "day",
            lit(1).alias("scored"),
            col("basis").isin(*COLD_START_BASES).cast("int").alias("cold"),
            (absolute_error() ** 2).alias("squared_error"),
        )
        if "days" in store:
            metrics = metrics.unionByName(store.read("days"))
        daily_totals = metrics.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        )
        return {"predictions": Append(predictions), "days": Replace(daily_totals)}

    return stream_to_store(
        deduplicate_valid_events(feed), store, process_batch, every=every
    )


def stream_prediction_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the feed with the trained model and return the event count, cold-start count and RMSE per UTC day."""
    store = TableStore(spark, output or new_scratch_path(spark, "prediction-errors"))
    if "histories" not in store:
        seed_model(load_training_ratings(spark, data_dir), store)
    maintain_prediction_errors(
        stream_table(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    rmse = sqrt(col("squared_error") / col("scored")).alias("rmse")
    daily_totals = store.read_or_empty(
        "days", "day date, scored bigint, cold bigint, squared_error double"
    )
    return daily_totals.select("day", "scored", "cold", rmse)
