"""Jobs that analyse the developer survey."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    left,
    lit,
    md5,
    nullif,
    regexp_replace,
)

from minespark.functions.salary import WEEKS_PER_YEAR, has_salary
from minespark.operators import survey
from minespark.sources.files import read_data_dictionary, read_survey
from minespark.sources.filesystem import publish_folder
from minespark.sources.reports import write_csv_report
from minespark.sources.schemas import TABLE_SCHEMAS
from minespark.sources.scratch import frees_scratch, materialize, new_scratch_path
from minespark.sources.tables import read_table


@frees_scratch
def run_response_counts(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Count responses with a salary per country and write a single CSV file with the total row first."""
    counts = survey.count_responses(read_survey(spark, input_path))
    write_csv_report(
        counts, output, [desc("is_total"), "country"], ["country", "responses"]
    )
    return counts


@frees_scratch
def run_partition_comparison(
    spark: SparkSession, input_path: str, output: str, partitions: int = 2
) -> DataFrame:
    """Compare even and by-country partitioning of salary rows, and write sizes and timings to a single CSV file."""
    comparison = survey.compare_partitioning(read_survey(spark, input_path), partitions)
    write_csv_report(
        comparison.drop("total_rows", "pair_groups"), output, [desc("layout")]
    )
    return comparison


@frees_scratch
def run_salary_stats(
    spark: SparkSession, input_path: str, output: str, weeks: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Annualise salaries and write the count, minimum, maximum and mean per country to a single CSV file."""
    stats = materialize(
        survey.salary_stats(read_survey(spark, input_path), weeks), "salary-stats"
    )
    write_csv_report(stats, output, ["country"])
    return stats


@frees_scratch
def run_question_coverage(
    spark: SparkSession, input_path: str, dictionary_path: str, output: str
) -> DataFrame:
    """Profile the survey against its data dictionary and write a single CSV file with one row per question."""
    coverage = survey.question_coverage(
        read_survey(spark, input_path), read_data_dictionary(spark, dictionary_path)
    )
    coverage = materialize(coverage, "coverage")
    write_csv_report(coverage, output, ["col_pos"])
    return coverage


def survey_annual_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw salary answer with its parsed annual amount, so unparseable answers can be inspected."""
    salaries = survey.annualise_salaries(_read_responses(spark, data_dir))
    return salaries.select(
        "respondent", "country", "salary", "salary_type", "annual_salary"
    )


def survey_salary_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by country and raw salary answer."""
    return survey.count_country_salary_pairs(
        survey.filter_salary_responses(_read_responses(spark, data_dir))
    )


def survey_question_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer count and most common answer for each question in the data dictionary."""
    questions = read_table(spark, data_dir, "survey_questions")
    return survey.question_coverage(_read_responses(spark, data_dir), questions)


def survey_salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics by currency and country, with currency subtotals. Currencies are never mixed."""
    return survey.salary_rollup(_read_responses(spark, data_dir))


def survey_tool_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics by currency and tool. A response counts once for each selected tool."""
    return survey.salary_stats_by_option(
        _read_responses(spark, data_dir), "tools", "tool"
    )


def survey_salary_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and the mean excluding outliers for each country."""
    return survey.robust_salary_stats(_read_responses(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles per country, with a rank error of at most 0.1%."""
    return survey.approximate_salary_percentiles(_read_responses(spark, data_dir))


def survey_country_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the survey partitioned by country, replacing any previous export, and return the exported row counts.

    The export is plain partitioned Parquet in ``<output>/responses``. The previous export is kept in a sibling
    directory that Parquet readers ignore. Null and empty countries share a partition and are counted as null.
    """
    output = output or new_scratch_path(spark, "survey-by-country")
    staging_path = f"{output}/_draft-{uuid4().hex}"
    responses = survey.drop_header_rows(_read_responses(spark, data_dir))
    with_partition_key = responses.withColumn(
        "country_folder", _country_folder_name(col("country"))
    )
    # Rebalance so that small countries produce one file each and large ones are split across tasks.
    with_partition_key.hint("rebalance", "country_folder").write.parquet(
        staging_path, partitionBy="country_folder"
    )
    publish_folder(spark, staging_path, f"{output}/responses")

    country = nullif("country", lit("")).alias("country")
    return (
        _read_exported_responses(spark, output)
        .groupBy(country)
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("respondent").alias("respondents"),
            count_if(has_salary(col("salary"))).alias("with_salary"),
        )
    )


def read_country_responses(
    spark: SparkSession, export_path: str, country: str | None
) -> DataFrame:
    """Read one country's responses from the output of ``survey_country_export``, using partition pruning."""
    folder = _country_folder_name(lit(country).cast("string"))
    return (
        _read_exported_responses(spark, export_path)
        .filter(col("country_folder") == folder)
        .drop("country_folder")
    )


def _read_exported_responses(spark: SparkSession, export_path: str) -> DataFrame:
    return spark.read.schema(
        f"{TABLE_SCHEMAS['survey_responses']}, country_folder string"
    ).parquet(f"{export_path}/responses")


def _country_folder_name(country: Column) -> Column:
    """Build a readable, filesystem-safe name. The hash suffix distinguishes names that differ in case or accents."""
    name = coalesce(country, lit(""))
    slug = left(regexp_replace(name, "[^A-Za-z0-9]+", "_"), lit(40))
    return concat(slug, lit("-"), md5(name))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")
