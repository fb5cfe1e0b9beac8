"""Jobs that ingest raw batches and upsert them into stored tables.

Each ingestion job writes typed rows to ``<output>/table`` and rejected lines, with the rejection reason, to
``<output>/quarantine``. It returns the status of every line, read back from those two directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, max_by, size, struct, when

from minespark.functions.ratings import PAIR
from minespark.functions.salary import is_answered
from minespark.operators import records
from minespark.operators.rating_updates import RatingUpdate, initial_ratings
from minespark.operators.ratings import current_ratings
from minespark.operators.skew import repartition_small_input
from minespark.session import cached
from minespark.sources.files import read_lines
from minespark.sources.schemas import SURVEY_COLUMNS, SURVEY_COLUMN_COUNT
from minespark.sources.scratch import frees_scratch, materialize, new_scratch_path
from minespark.sources.store import TableStore, Upsert
from minespark.sources.tables import read_table, write_table

SURVEY_SUMMARY = ["respondent", "country", "salary", "salary_type", "remarks"]
LINE_PARSERS = {
    "ratings": records.parse_rating_lines,
    "baskets": records.parse_basket_lines,
    "users": records.parse_user_lines,
}


@frees_scratch
def run_load(spark: SparkSession, kind: str, input_path: str, output: str) -> DataFrame:
    """Load raw rating, basket or user files, quarantine rejected lines and return line counts by status."""
    ingested_df = ingest_parsed_lines(
        LINE_PARSERS[kind](read_lines(spark, input_path)), output
    )
    return ingested_df.groupBy("status").agg(count("*").alias("lines"))


def ingest_parsed_lines(parsed_df: DataFrame, output: str | None) -> DataFrame:
    """Write valid and quarantined lines to separate tables; return (line_id, status, fields...) for every line."""
    output = output or new_scratch_path(parsed_df.sparkSession, "delivery")
    with cached(parsed_df):
        valid_df = write_table(records.valid_records(parsed_df), f"{output}/table")
        quarantine_df = write_table(
            records.rejected_records(parsed_df), f"{output}/quarantine"
        )
    loaded_df = valid_df.withColumn("status", lit(records.OK))
    return quarantine_df.drop("line").unionByName(loaded_df, allowMissingColumns=True)


def survey_column_names(questions: DataFrame) -> list[str]:
    """Return the survey's column names in file order, as listed in its data dictionary."""
    columns_df = questions.filter(col("col_pos").between(0, SURVEY_COLUMN_COUNT - 1))
    entries = columns_df.orderBy("col_pos").limit(SURVEY_COLUMN_COUNT + 1).collect()
    if [entry.col_pos for entry in entries] != list(range(SURVEY_COLUMN_COUNT)):
        raise ValueError(
            f"the data dictionary must name each of the {SURVEY_COLUMN_COUNT} positions exactly once"
        )
    return [entry.column_name for entry in entries]


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw survey records using the data dictionary's column names, quarantining headers and invalid records."""
    column_names = survey_column_names(read_table(spark, data_dir, "survey_questions"))
    lines = repartition_small_input(read_table(spark, data_dir, "survey_lines"))
    ingested_df = ingest_parsed_lines(
        records.parse_survey_lines(lines, column_names), output
    )
    answer_count = size(F.filter(array(*SURVEY_COLUMNS), is_answered))
    answered_col = when(col("status") == records.OK, answer_count).alias("answered")
    renamed_df = ingested_df.toDF("line_id", "status", *SURVEY_COLUMNS)
    return renamed_df.select("line_id", "status", *SURVEY_SUMMARY, answered_col)


def ratings_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw rating lines, quarantining file headers and invalid lines."""
    return ingest_parsed_lines(
        records.parse_rating_lines(read_table(spark, data_dir, "rating_lines")), output
    )


def baskets_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw ``review_id,word`` lines, quarantining invalid lines."""
    return ingest_parsed_lines(
        records.parse_basket_lines(read_table(spark, data_dir, "basket_lines")), output
    )


def users_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ID and three clustering features from raw JSON user records, quarantining invalid records."""
    return ingest_parsed_lines(
        records.parse_user_lines(read_table(spark, data_dir, "user_lines")), output
    )


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the rating feed into the ratings table, initialising it from the training file on the first run.

    Returns every rating after the upsert, its previous value, and its change type: inserted, updated or unchanged.
    """
    store = TableStore(spark, output or new_scratch_path(spark, "ratings"))
    if "ratings" not in store:
        train_df = current_ratings(read_table(spark, data_dir, "ratings_train"))
        store.commit(ratings=initial_ratings(train_df))
    previous_df = store.read("ratings").select(
        *PAIR, col("stars").alias("previous_stars")
    )
    store.commit(
        ratings=RatingUpdate(store, read_table(spark, data_dir, "rating_feed")).change
    )

    stars = col("stars")
    previous_stars = col("previous_stars")
    change = (
        when(previous_stars.isNull(), "inserted")
        .when(stars != previous_stars, "updated")
        .otherwise("unchanged")
    )
    merged_df = store.read("ratings").join(previous_df, PAIR, "left")
    return merged_df.select(*PAIR, stars, previous_stars, change.alias("change"))


def user_profiles_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid JSON record into the profiles table, initialising it on the first run.

    Returns every profile after the upsert and its change type: inserted, replaced or kept.
    """
    store = TableStore(spark, output or new_scratch_path(spark, "profiles"))
    if "profiles" not in store:
        store.commit(
            profiles=Upsert(read_table(spark, data_dir, "user_profiles"), ["user_id"])
        )
    previous_df = store.read("profiles")
    with cached(
        records.parse_user_lines(read_table(spark, data_dir, "user_lines")).drop("line")
    ) as parsed_df:
        latest_record = max_by(struct(*previous_df.columns[1:]), "line_id").alias(
            "record"
        )
        updates = (
            records.valid_records(parsed_df)
            .groupBy("user_id")
            .agg(latest_record)
            .select("user_id", "record.*")
        )
        updates = materialize(updates, "delivered-profiles")
    store.commit(profiles=Upsert(updates, ["user_id"]))

    existing_users = previous_df.select("user_id", lit("replaced").alias("change"))
    changes = (
        updates.select("user_id")
        .join(existing_users, "user_id", "left")
        .fillna("inserted", "change")
    )
    return (
        store.read("profiles").join(changes, "user_id", "left").fillna("kept", "change")
    )
