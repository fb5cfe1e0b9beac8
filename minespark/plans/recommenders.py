"""Jobs that compare the recommenders with each other and with simple baselines on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, log1p, when

from minespark.functions.ratings import PAIR
from minespark.operators import evaluation, itemcf, top_products
from minespark.operators.als import Factorizer, FactorModel
from minespark.operators.ratings import current_ratings, mean_tables
from minespark.operators.skew import skew_join, skew_join_all
from minespark.plans.itemcf import recommendations
from minespark.plans.ratings import load_test_ratings, load_training_ratings
from minespark.session import run_concurrently
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

# Minimum star rating for a business to count as relevant to a user.
LIKED_STARS = 4


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE for three mean baselines, item-based CF and ALS, excluding cold-start test rows."""
    ratings = load_training_ratings(spark, data_dir)
    warm_df = materialize(
        skew_join_all(load_test_ratings(spark, data_dir), mean_tables(ratings)),
        "warm-lines",
    )
    test_df = warm_df.drop("user_mean", "business_mean")
    overall_mean = lit(ratings.agg(avg("stars")).first()[0]).cast("double")
    methods = {
        "overall_mean": lambda: test_df.withColumn("prediction", overall_mean),
        "user_mean": lambda: warm_df.withColumnRenamed("user_mean", "prediction"),
        "business_mean": lambda: warm_df.withColumnRenamed(
            "business_mean", "prediction"
        ),
        "itemcf": lambda: itemcf.predict(itemcf.user_histories(ratings), test_df),
        "als": lambda: Factorizer(ratings).fit().predict(test_df),
    }

    def evaluate(method: str) -> list:
        return [
            method,
            *methods[method]()
            .agg(evaluation.scored(), evaluation.rmse(), evaluation.mae())
            .first(),
        ]

    schema = "method string, scored bigint, rmse double, mae double"
    return create_small_dataframe(
        spark, run_concurrently(spark, evaluate, methods), schema
    )


def recommendation_hit_rates(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Compute hit rate and recall at ``n`` for each method, treating highly rated test businesses as relevant.

    Low rating error does not imply good rankings, so the top-N lists are also evaluated against a popularity
    baseline. Only users with training ratings are included, and only businesses they did not rate in training.
    """
    ratings = load_training_ratings(spark, data_dir)
    relevant_df = current_ratings(
        skew_join(
            load_test_ratings(spark, data_dir),
            ratings.select("user_id").distinct(),
            "user_id",
        )
    )
    relevant_df = materialize(
        relevant_df.filter(col("stars") >= LIKED_STARS).join(
            ratings, PAIR, "left_anti"
        ),
        "liked",
    )
    factorizer = Factorizer(ratings)

    def recommend_popular() -> DataFrame:
        """Recommend the most-rated businesses using a rank-1 factor model with identical user factors."""
        factor = when(col("kind") == "business", log1p("ratings")).otherwise(1.0)
        return top_products.recommend(
            FactorModel(factorizer.ids.withColumn("factors", array(factor)), 1),
            ratings,
            n,
        )

    def recommend_itemcf() -> DataFrame:
        return recommendations(ratings, n)

    def recommend_als() -> DataFrame:
        return top_products.recommend(factorizer.fit(), ratings, n)

    methods = {
        "popular": recommend_popular,
        "itemcf": recommend_itemcf,
        "als": recommend_als,
    }

    def evaluate(method: str) -> list:
        return [
            method,
            *evaluation.list_quality(
                materialize(methods[method](), "recommendations"), relevant_df
            ),
        ]

    schema = "method string, users bigint, hit_rate double, recall double, businesses_listed bigint"
    return create_small_dataframe(
        spark, run_concurrently(spark, evaluate, methods), schema
    )
