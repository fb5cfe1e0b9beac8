"""Incrementally update survey statistics from a stream of responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minespark.operators.survey import salary_stats
from minespark.sources.scratch import new_scratch_path
from minespark.sources.store import TableStore, Upsert
from minespark.sources.tables import stream_table
from minespark.streaming.runner import stream_to_store


def maintain_salary_stats(
    responses_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert into the ``stats`` table. Spark keeps one running aggregate per country and emits those that change."""

    def build_updates(changed_df: DataFrame) -> dict:
        return {"stats": Upsert(changed_df, ["country"])}

    return stream_to_store(
        salary_stats(responses_df), store, build_updates, "update", every
    )


def stream_salary_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the responses and return the count and minimum, maximum and mean annual salary per country."""
    store = TableStore(spark, output or new_scratch_path(spark, "salary-stats"))
    maintain_salary_stats(
        stream_table(spark, data_dir, "survey_responses"), store
    ).awaitTermination()
    schema = "country string, responses bigint, min_salary bigint, max_salary bigint, avg_salary double"
    return store.read_or_empty("stats", schema)
