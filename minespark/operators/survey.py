"""Survey response statistics. All pre-aggregate before the shuffle, so large countries do not cause skew."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    grouping,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from minespark.functions.salary import (
    WEEKS_PER_YEAR,
    annualise,
    has_salary,
    is_answered,
    mean_to_cents,
    parse_amount,
    parse_selected_options,
)
from minespark.operators.ranking import running_totals
from minespark.operators.skew import skew_join, repartition_small_input
from minespark.session import cached
from minespark.sources.scratch import materialize
from minespark.sources.tables import create_small_dataframe

HEADER_COUNTRY = "Country"
QUARTILES = {"q1": 1, "median": 2, "q3": 3}
# The percentile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def drop_header_rows(survey: DataFrame) -> DataFrame:
    """Drop the repeated header rows left by concatenating CSV files."""
    return survey.filter(~col("country").eqNullSafe(HEADER_COUNTRY))


def filter_salary_responses(survey: DataFrame) -> DataFrame:
    return drop_header_rows(survey).filter(has_salary(col("salary")))


def annualise_salaries(survey: DataFrame, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """Keep responses with a salary and add ``annual_salary``, which is null if the answer cannot be parsed."""
    annual_salary = annualise(parse_amount(col("salary")), col("salary_type"), weeks)
    return filter_salary_responses(survey).withColumn("annual_salary", annual_salary)


def count_responses(survey: DataFrame) -> DataFrame:
    """Count responses with a salary per country and add a total row, even if the total is 0."""
    counts = materialize(
        filter_salary_responses(survey)
        .groupBy("country")
        .agg(count("*").alias("responses"))
    )
    total = counts.agg(coalesce(F.sum("responses"), lit(0)).alias("responses"))
    return total.select(
        lit(True).alias("is_total"), lit("Total").alias("country"), "responses"
    ).union(counts.select(lit(False), "country", "responses"))


def count_country_salary_pairs(responses: DataFrame) -> DataFrame:
    """Count responses by country and raw salary answer."""
    return responses.groupBy("country", "salary").agg(count("*").alias("responses"))


def salary_stats(survey: DataFrame, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """Compute the count, minimum, maximum and mean annual salary per country. Supports streaming input."""
    salaries = annualise_salaries(survey, weeks).filter(col("country").isNotNull())
    return salaries.groupBy("country").agg(*_salary_aggregates())


def salary_rollup(survey: DataFrame) -> DataFrame:
    """Compute salary statistics per currency and country, with a subtotal per currency."""
    grouping_sets = [["currency", "country"], ["currency"]]
    grouped = annualise_salaries(survey).groupingSets(
        grouping_sets, "currency", "country"
    )
    stats = grouped.agg(
        (grouping("country") == 1).alias("is_subtotal"), *_salary_aggregates()
    )
    return stats.select(
        "is_subtotal", *(name for name in stats.columns if name != "is_subtotal")
    )


def salary_stats_by_option(
    survey: DataFrame, question_col: str, option_col: str
) -> DataFrame:
    """Compute salary statistics per currency and selected option of ``question_col``, output as ``option_col``."""
    exploded = annualise_salaries(survey).withColumn(
        option_col, explode(parse_selected_options(col(question_col)))
    )
    return exploded.groupBy("currency", option_col).agg(*_salary_aggregates())


def robust_salary_stats(survey: DataFrame) -> DataFrame:
    """Compute exact quartiles, the outlier count (1.5 * IQR rule) and the mean without outliers per country."""
    salary = col("annual_salary")
    frequency = col("times")
    histogram = (
        _get_valid_salaries(survey)
        .groupBy("country", "annual_salary")
        .agg(count("*").alias("times"))
    )
    histogram = materialize(histogram, "salary-histogram")
    totals = histogram.groupBy("country").agg(F.sum(frequency).alias("salaries"))
    cumulative_counts = materialize(
        running_totals(histogram, ["country"], ["annual_salary"], reached=frequency)
    )

    def compute_quartile(quartile: int) -> Column:
        return F.min(when(col("reached") * 4 >= col("salaries") * quartile, salary))

    quartiles = (
        skew_join(cumulative_counts, totals, "country")
        .groupBy("country", "salaries")
        .agg(
            *(
                compute_quartile(quartile).alias(name)
                for name, quartile in QUARTILES.items()
            )
        )
    )
    q1, q3 = col("q1"), col("q3")
    inliers = when(
        2 * greatest(q1 - salary, salary - q3) <= 3 * (q3 - q1), frequency
    ).otherwise(0)
    return (
        skew_join(histogram, quartiles, "country")
        .groupBy(*quartiles.columns)
        .agg(
            F.sum(frequency - inliers).alias("outliers"),
            (
                F.sum(salary.cast("decimal(16, 0)") * inliers).cast("double")
                / F.sum(inliers)
            ).alias("trimmed_mean"),
        )
    )


def approximate_salary_percentiles(
    survey: DataFrame, percents: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate salary percentiles per country in one pass, using a sketch of bounded size."""
    fractions = [percent / 100 for percent in percents]
    sketch = percentile_approx("annual_salary", fractions, SKETCH_ACCURACY).alias(
        "found"
    )
    stats = (
        _get_valid_salaries(survey)
        .groupBy("country")
        .agg(count("*").alias("salaries"), sketch)
    )
    percentile_cols = (
        col("found")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    )
    return stats.select("country", "salaries", *percentile_cols)


def question_coverage(survey: DataFrame, questions: DataFrame) -> DataFrame:
    """Profile each question in the data dictionary: answered, missing and distinct counts, and the top answer."""
    records = repartition_small_input(
        drop_header_rows(survey).select(array(*survey.columns).alias("answers"))
    )
    exploded = records.select(posexplode("answers").alias("col_pos", "answer"))
    answer = col("answer")
    frequency = col("count")
    answer_counts = exploded.groupBy(
        "col_pos", when(is_answered(answer), answer).alias("answer")
    ).count()
    has_answer = answer.isNotNull()
    profile = answer_counts.groupBy("col_pos").agg(
        F.sum(when(has_answer, frequency)).alias("answered"),
        F.sum(when(~has_answer, frequency)).alias("missing"),
        count(answer).alias("distinct_answers"),
        min_by(answer, when(has_answer, struct(-frequency, answer))).alias(
            "top_answer"
        ),
        F.max(when(has_answer, frequency)).alias("top_count"),
    )
    valid_questions = questions.filter(
        col("col_pos").between(0, len(survey.columns) - 1)
    )
    # The profile has one row per survey column, so it is safe to broadcast.
    return valid_questions.join(broadcast(profile), "col_pos", "left").fillna(0)


def compare_partitioning(survey: DataFrame, num_partitions: int = 2) -> DataFrame:
    """Benchmark an aggregation with round-robin partitioning ('standard') and partitioning by country ('partition').

    Partitioning by country avoids the aggregation's shuffle but inherits the skew in country sizes; the
    partition sizes ``rows_0``, ``rows_1``, ... show how much.
    """
    pairs = materialize(
        filter_salary_responses(survey).select("country", "salary"), "salary-pairs"
    )
    layouts = {
        "standard": pairs.repartition(num_partitions),
        "partition": pairs.repartition(num_partitions, "country"),
    }
    rows = [
        (name, *_benchmark_partitioning(df, num_partitions))
        for name, df in layouts.items()
    ]
    metric_cols = [
        *(f"rows_{i}" for i in range(num_partitions)),
        "total_rows",
        "pair_groups",
        "elapsed_ms",
    ]
    schema = ", ".join(["layout string", *(f"{name} bigint" for name in metric_cols)])
    return create_small_dataframe(survey.sparkSession, rows, schema)


def _benchmark_partitioning(df: DataFrame, num_partitions: int) -> list[int]:
    with cached(df):
        rows_per_partition = dict(df.groupBy(spark_partition_id()).count().collect())
        start_time = time.perf_counter()
        num_groups = count_country_salary_pairs(df).count()
        elapsed_ms = round((time.perf_counter() - start_time) * 1000)
    sizes = [rows_per_partition.get(i, 0) for i in range(num_partitions)]
    return [*sizes, sum(sizes), num_groups, elapsed_ms]


def _get_valid_salaries(survey: DataFrame) -> DataFrame:
    return annualise_salaries(survey).select("country", "annual_salary").dropna()


def _salary_aggregates() -> list[Column]:
    return [
        count("*").alias("responses"),
        F.min("annual_salary").alias("min_salary"),
        F.max("annual_salary").alias("max_salary"),
        mean_to_cents(col("annual_salary")).alias("avg_salary"),
    ]
