"""Upserting feed events into a store's ``ratings`` table.

The schema is (user_id, business_id, event_id, stars, rated_at). Storing each rating's event id and timestamp
ensures that stale or redelivered events have no effect, whichever batch they arrive in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, struct

from minespark.functions.ratings import PAIR
from minespark.operators.ratings import get_latest_events
from minespark.sources.scratch import materialize
from minespark.sources.store import TableStore, Upsert


def initial_ratings(ratings: DataFrame) -> Upsert:
    """Return the upsert for the table's initial load. These ratings are treated as older than any event."""
    event_id = lit(None).cast("bigint")
    rated_at = lit(None).cast("timestamp")
    initial_df = ratings.select(
        *PAIR, event_id.alias("event_id"), "stars", rated_at.alias("rated_at")
    )
    return Upsert(initial_df, PAIR, is_copy=True)


class RatingUpdate:
    """The result of merging a feed into the stored ratings. Only buckets containing the feed's users are read.

    ``by_user`` merges those users' full histories up front, so ``histories`` avoids a second table scan.
    """

    def __init__(self, store: TableStore, feed: DataFrame, by_user: bool = False):
        self._store, self._merged = store, None
        events = materialize(get_latest_events(feed), "events")
        version = struct("rated_at", "event_id", "stars")
        keys = events.select("user_id").distinct() if by_user else events.select(*PAIR)
        existing = store.read("ratings", matching=keys).select(
            *PAIR, version.alias("stored")
        )
        incoming = events.select(*PAIR, version.alias("event"))
        if by_user:
            combined = incoming.unionByName(
                existing, allowMissingColumns=True
            ).repartition("user_id")
            merged = combined.groupBy(*PAIR).agg(
                F.max("event").alias("event"), F.max("stored").alias("stored")
            )
        else:
            merged = incoming.join(existing, PAIR, "left")
        # Initial ratings have a null timestamp, which sorts before any event timestamp.
        merged = merged.withColumn("newest", greatest("event", "stored"))
        previous_stars = col("stored.stars").alias("previous_stars")
        output_cols = [
            *PAIR,
            "newest.event_id",
            "newest.stars",
            "newest.rated_at",
            previous_stars,
        ]
        # ``self.ratings`` holds the merged row and any ``previous_stars`` for each pair with a valid event.
        if by_user:
            self._merged = materialize(
                merged.select(*output_cols, isnotnull("event").alias("touched")),
                "histories",
            )
            self.ratings = self._merged.filter("touched").drop("touched")
        else:
            self.ratings = materialize(merged.select(*output_cols), "revised-ratings")

    @property
    def change(self) -> Upsert:
        return Upsert(self.ratings.drop("previous_stars"), PAIR)

    def histories(self) -> DataFrame:
        """Return all ratings of users with an event, materialized as (user_id, business_id, old, new, touched)."""
        if self._merged is not None:
            return self._merged.selectExpr(
                *PAIR, "previous_stars AS old", "stars AS new", "touched"
            )
        existing = self._store.read(
            "ratings", matching=self.ratings.select("user_id").distinct()
        )
        joined = existing.select(*PAIR, col("stars").alias("old")).join(
            self.ratings, PAIR, "full"
        )
        new_stars = coalesce("stars", "old").alias("new")
        has_event = isnotnull("stars").alias("touched")
        return materialize(
            joined.select(*PAIR, "old", new_stars, has_event), "revised-histories"
        )
