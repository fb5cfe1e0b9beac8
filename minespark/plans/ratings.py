"""Jobs that validate, encode and summarise the rating files, plus the runner shared by both recommenders."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_list, count_if, lit, sort_array, struct

from minespark.functions.ratings import is_valid_rating
from minespark.operators import ratings
from minespark.operators.evaluation import error_report
from minespark.operators.skew import skew_join_all
from minespark.session import run_concurrently
from minespark.sources.files import read_ratings
from minespark.sources.reports import write_json_report, write_predictions
from minespark.sources.scratch import frees_scratch, materialize, new_scratch_path
from minespark.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Takes materialized training ratings and test rows; returns the test rows with a ``prediction`` (null if unscored).
Predictor = Callable[[DataFrame, DataFrame], DataFrame]


def load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid training rating for each user-business pair, materialized for reuse."""
    return materialize(
        ratings.current_ratings(read_table(spark, data_dir, "ratings_train")), "ratings"
    )


def load_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test ratings without deduplicating them."""
    return ratings.valid_lines(read_table(spark, data_dir, "ratings_test"))


@frees_scratch
def run_predictor(
    spark: SparkSession,
    predictor: Predictor,
    train_path: str,
    test_path: str,
    output: str,
    **csv_options,
) -> DataFrame:
    """Fit a predictor on the training CSV and score the test CSV.

    Writes the sorted predictions to ``<output>/predictions``, and the error bands, the RMSE and the counts of
    invalid and unscored rows to ``<output>/report``.
    """

    def load_and_clean(
        source: tuple[str, Callable[[DataFrame], DataFrame]],
    ) -> tuple[DataFrame, int]:
        (path, clean), observation = source, Observation()
        raw_df = read_ratings(spark, path, **csv_options)
        valid_df = materialize(
            clean(
                raw_df.observe(
                    observation, count_if(~is_valid_rating()).alias("invalid")
                )
            ),
            "ratings",
        )
        # Spark drops the observed metric when it prunes an empty plan, so count the input rows in that case.
        return valid_df, (
            raw_df.count() if valid_df.isEmpty() else observation.get["invalid"]
        )

    sources = [(train_path, ratings.current_ratings), (test_path, ratings.valid_lines)]
    (train_df, invalid_train), (test_df, invalid_test) = run_concurrently(
        spark, load_and_clean, sources
    )
    log.info(
        "dropped %d invalid training rows and %d invalid test rows",
        invalid_train,
        invalid_test,
    )
    all_predictions = materialize(predictor(train_df, test_df), "predictions")
    predictions = all_predictions.filter(col("prediction").isNotNull())
    write_predictions(predictions, f"{output}/predictions")

    bands = sort_array(collect_list(struct("band", "label", "predictions"))).alias(
        "bands"
    )
    report = (
        error_report(all_predictions).groupBy("scored", "skipped", "rmse").agg(bands)
    )
    invalid_counts = {
        "invalid_train_rows": lit(invalid_train),
        "invalid_test_rows": lit(invalid_test),
    }
    write_json_report(report.withColumns(invalid_counts), f"{output}/report")
    return predictions


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rows, duplicate user-business pairs and train/test overlap, for review before modelling."""
    return ratings.quality_report(
        *(read_table(spark, data_dir, f"ratings_{name}") for name in ("train", "test"))
    )


def rating_id_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode user and business IDs as integers. Writes ``codes`` and the encoded ``train`` and ``test`` tables."""
    output = output or new_scratch_path(spark, "encoded-ratings")
    splits = {
        name: read_table(spark, data_dir, f"ratings_{name}")
        for name in ("train", "test")
    }
    id_mapping = write_table(
        ratings.build_id_mapping(splits["train"].union(splits["test"])),
        f"{output}/codes",
    )
    run_concurrently(
        spark,
        lambda name: write_table(
            ratings.encode_ids(splits[name], id_mapping), f"{output}/{name}"
        ),
        splits,
    )
    return id_mapping


def business_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rater count and mean rating for each business."""
    latest_ratings = ratings.current_ratings(
        read_table(spark, data_dir, "ratings_train")
    )
    return ratings.mean_stars(latest_ratings, "business_id")


def user_rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's latest ratings into one row, with their mean."""
    return ratings.histories(
        ratings.current_ratings(read_table(spark, data_dir, "ratings_train"))
    )


def cold_start_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each test row as warm or cold-start (user or business absent from the training data)."""
    return ratings.cold_start_status(
        load_test_ratings(spark, data_dir), load_training_ratings(spark, data_dir)
    )


def mean_fallback_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every test rating using only the mean fallbacks, as a baseline for both recommenders."""
    test_df = load_test_ratings(spark, data_dir)
    with_means = skew_join_all(
        test_df, ratings.mean_tables(load_training_ratings(spark, data_dir)), "left"
    )
    return ratings.predict_with_mean_fallback(with_means).select(
        *test_df.columns, "prediction", "basis"
    )


def approx_business_raters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct raters per business by writing and merging sketches of the training file and rating feed."""
    output = output or new_scratch_path(spark, "rater-sketches")

    def write_sketches(source: str) -> DataFrame:
        return write_table(
            ratings.rater_sketches(read_table(spark, data_dir, source)),
            f"{output}/{source}",
        )

    train_sketches, feed_sketches = run_concurrently(
        spark, write_sketches, ["ratings_train", "rating_feed"]
    )
    return ratings.merge_rater_sketches(train_sketches.union(feed_sketches))
