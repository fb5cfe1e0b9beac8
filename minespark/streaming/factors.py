"""Incrementally update an ALS factor model from a stream of ratings, without full retraining.

Each batch recomputes its users' factors from their full rating histories, then recomputes the factors of every
business they rated to fit all of its raters. Each business's normal equations are stored and updated with the
deltas from those users, so the cost scales with the batch's users rather than with the raters of a hot business.
Each commit is a model version that ``load_published_model`` can load for serving.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from minespark.functions.ratings import PAIR
from minespark.operators.als import AlsSettings, Factorizer, FactorModel
from minespark.operators.least_squares import (
    add_up,
    equation_terms,
    normal_equations,
    solve,
)
from minespark.operators.rating_updates import RatingUpdate, initial_ratings
from minespark.operators.ratings import ID_COLUMNS
from minespark.operators.skew import skew_join
from minespark.plans.ratings import load_training_ratings
from minespark.sources.scratch import materialize, new_scratch_path
from minespark.sources.store import TableStore, Upsert
from minespark.sources.tables import stream_table
from minespark.streaming.runner import stream_to_store


def seed_factors(
    ratings: DataFrame, store: TableStore, settings: AlsSettings = AlsSettings()
) -> None:
    """Fit a full model on materialized ``ratings`` and commit it as the first version."""
    model = Factorizer(ratings).fit(settings)
    # New businesses are initialized to the mean business vector, or to all ones if there are no businesses yet.
    mean_factors = (
        coalesce(avg(col("factors")[dim]), lit(1.0)) for dim in range(settings.rank)
    )
    equations = normal_equations(
        skew_join(ratings, model.side("user"), "user_id"), "business_id", settings.rank
    )
    store.commit(
        **_build_model_changes(
            store, {kind: model.side(kind) for kind in ID_COLUMNS}, equations
        ),
        ratings=initial_ratings(ratings),
        regularisation=settings.regularisation,
        typical_business=list(model.side("business").agg(*mean_factors).first()),
    )


def maintain_factors(
    feed: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Commit a new model version per batch to a store initialized by ``seed_factors``."""
    default_factors = store.properties["typical_business"]
    regularisation = store.properties["regularisation"]
    rank = len(default_factors)

    def process_batch(batch: DataFrame) -> dict:
        update = RatingUpdate(store, batch)
        histories = update.histories()
        old_ratings, new_ratings = (
            histories.select(*PAIR, col(name).alias("stars")).dropna()
            for name in ("old", "new")
        )
        business_ids = materialize(
            histories.select("business_id").distinct(), "touched-businesses"
        )

        prior_factors = business_ids.join(
            store.read("business", matching=business_ids), "business_id", "left"
        )
        prior_factors = prior_factors.withColumn(
            "factors", coalesce("factors", lit(default_factors))
        )
        user_equations = normal_equations(
            skew_join(new_ratings, prior_factors, "business_id"), "user_id", rank
        )
        user_factors = materialize(
            solve(user_equations, "user_id", rank, regularisation), "user-factors"
        )

        def build_terms(ratings: DataFrame, factors: DataFrame, sign: int) -> DataFrame:
            joined = skew_join(ratings, factors.select("user_id", "factors"), "user_id")
            return joined.select("business_id", *equation_terms(rank, sign))

        retractions = build_terms(
            old_ratings, store.read("user", matching=user_factors.select("user_id")), -1
        )
        terms = (
            store.read("equations", matching=business_ids)
            .union(retractions)
            .union(build_terms(new_ratings, user_factors, 1))
        )
        business_equations = materialize(
            add_up(terms, "business_id"), "business-equations"
        )
        business_factors = solve(
            business_equations, "business_id", rank, regularisation
        )
        factors_by_kind = {"user": user_factors, "business": business_factors}
        return {
            **_build_model_changes(store, factors_by_kind, business_equations),
            "ratings": update.change,
        }

    return stream_to_store(feed, store, process_batch, every=every)


def load_published_model(store: TableStore) -> FactorModel:
    """Load the model as of the store's version."""
    factors_by_kind = {kind: store.read(kind) for kind in ID_COLUMNS}
    return FactorModel.of_sides(
        factors_by_kind, len(store.properties["typical_business"])
    )


def stream_als_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the trained model from the feed and return its factors, each with the version that last wrote it."""
    store = TableStore(spark, output or new_scratch_path(spark, "factor-versions"))
    if "ratings" not in store:
        seed_factors(load_training_ratings(spark, data_dir), store)
    maintain_factors(
        stream_table(spark, data_dir, "rating_feed"), store
    ).awaitTermination()
    return load_published_model(store).table


def _build_model_changes(
    store: TableStore, factors_by_kind: dict[str, DataFrame], equations: DataFrame
) -> dict:
    version = lit(store.version + 1)
    changes = {
        kind: Upsert(factors_by_kind[kind].withColumn("version", version), [key])
        for kind, key in ID_COLUMNS.items()
    }
    return changes | {"equations": Upsert(equations, ["business_id"])}
