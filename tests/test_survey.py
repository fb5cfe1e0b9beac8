import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from minespark.functions.salary import annualise, mean_to_cents, parse_amount
from minespark.plans import survey, survey_sql
from minespark.sources.schemas import SURVEY_COLUMNS
from minespark.sources.tables import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_part_files,
    select,
    write_rows,
    read_output_text,
)

JOBS = [
    (survey.survey_annual_salaries, survey_sql.ANNUAL_SALARIES),
    (survey.survey_salary_pair_counts, survey_sql.SALARY_PAIR_COUNTS),
    (survey.survey_question_coverage, survey_sql.QUESTION_COVERAGE),
    (survey.survey_salary_rollup, survey_sql.SALARY_ROLLUP),
    (survey.survey_tool_salaries, survey_sql.TOOL_SALARIES),
    (survey.survey_salary_robust_stats, survey_sql.ROBUST_SALARY_STATS),
    (survey.survey_country_export, survey_sql.COUNTRY_EXPORT_COUNTS),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)

# Synthetic survey answers: (country, salary, salary_type).
ANSWERS = [
    ("Country", "Salary", "SalaryType"),
    ("Aland", "1,000", "Monthly"),
    ("Aland", "100.99", "Weekly"),
    ("Aland", "45k", "Yearly"),
    ("Aland", "NA", "Yearly"),
    ("Aland", "0", None),
    ("ALAND", "7", "monthly"),
    ("Aland ", "", None),
    ('The "Free" Île, Union of', "-2.5", "Monthly"),
    ("a/b=c%20", "5", None),
    ("007", "5", None),
    ("NA", "1e+05", "NA"),
    ("", "3", None),
    (None, "9", None),
    ("Bland", None, None),
]
RESPONSES = [
    {
        "respondent": str(index),
        "country": country,
        "salary": salary,
        "salary_type": period,
        "remarks": 'a,\n"b"',
    }
    for index, (country, salary, period) in enumerate(ANSWERS)
]


@pytest.fixture
def odd_dir(spark, tmp_path):
    write_rows(tmp_path, "survey_responses", [*RESPONSES, RESPONSES[1]])
    questions = [
        (name.title(), f"About {name}?", position)
        for position, name in enumerate(SURVEY_COLUMNS)
    ]
    write_rows(
        tmp_path, "survey_questions", [*questions, ("Beyond", "Not a column", 129)]
    )
    return str(tmp_path)


@pytest.fixture
def survey_csv(tmp_path):
    path = tmp_path / "survey.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.DictWriter(
            file, SURVEY_COLUMNS, restval=None, quoting=csv.QUOTE_NOTNULL
        ).writerows(RESPONSES)
    return str(path)


@parametrize_jobs
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@parametrize_jobs
def test_job_matches_sql_on_edge_cases(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_salaries_are_parsed_exactly_and_truncated_toward_zero(spark):
    cases = [
        ("2,000,000", "Monthly", 24_000_000),
        (" 61000 ", None, 61_000),
        ("+.5", "Weekly", 26),
        ("5.", "weekly", 5),
        ("-0.99", None, 0),
        ("-100.99", "Weekly", -5251),
        ("1E3", "Monthly", 12_000),
        ("999999999999.99999", None, 999_999_999_999),
        ("0.08333333333333333", "Monthly", 0),
        ("1e-999999999", None, 0),
        ("0e999999999", None, 0),
        *(
            (text, None, None)
            for text in (
                "1e12",
                "1e999999999",
                "NaN",
                "Infinity",
                "0x10",
                "5d",
                "5\n",
                "\t5",
            )
        ),
        *(
            (text, None, None)
            for text in ("52 000", "1.200.000", "５０００", ".", "-", "", "1e")
        ),
    ]
    df = create_small_dataframe(
        spark, [case[:2] for case in cases], "salary string, period string"
    )
    assert_same_rows(
        df.withColumn("annual", annualise(parse_amount(df.salary), df.period)), cases
    )


def test_mean_rounds_half_to_even(spark):
    # The group means are 0.125, 0.375, -0.125 and 1.015. As a double, the last is slightly below 1.015.
    amounts = {
        "a": [1] + [0] * 7,
        "b": [3] + [0] * 7,
        "c": [-1] + [0] * 7,
        "d": [203] + [0] * 199,
    }
    df = create_small_dataframe(
        spark,
        [(key, n) for key, values in amounts.items() for n in values],
        "key string, n long",
    )
    means_df = df.groupBy("key").agg(mean_to_cents(col("n")))
    assert sorted(means_df.collect()) == [
        ("a", 0.12),
        ("b", 0.38),
        ("c", -0.12),
        ("d", 1.02),
    ]


def test_response_report_starts_with_total_and_has_no_header(
    spark, survey_csv, tmp_path
):
    survey.run_response_counts(spark, survey_csv, str(tmp_path / "report"))
    assert len(list_part_files(tmp_path / "report")) == 1
    assert read_output_text(tmp_path / "report").splitlines() == [
        "Total,11",
        ",1",
        '"",1',
        "007,1",
        "ALAND,1",
        "Aland,3",
        "Aland ,1",
        "NA,1",
        '"The ""Free"" Île, Union of",1',
        "a/b=c%20,1",
    ]


def test_salary_report_counts_unparseable_salaries_but_excludes_them_from_mean(
    spark, survey_csv, tmp_path
):
    survey.run_salary_stats(spark, survey_csv, str(tmp_path / "report"))
    lines = read_output_text(tmp_path / "report").splitlines()
    assert lines[2:5] == ["ALAND,1,7,7,7.0", "Aland,3,5251,12000,8625.5", "Aland ,1,,,"]
    assert len(lines) == 8


def test_coverage_report_uses_data_dictionary_column_names(spark, survey_csv, tmp_path):
    (tmp_path / "dictionary").write_text(
        "Column,Question\nRespondent,Who?\nHobby,Fun?\n"
    )
    survey.run_question_coverage(
        spark, survey_csv, f"{tmp_path}/dictionary", f"{tmp_path}/report"
    )
    assert (
        read_output_text(tmp_path / "report")
        == "0,Respondent,Who?,14,0,14,1,1\n1,Hobby,Fun?,0,14,0,,0\n"
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    survey.survey_salary_pair_counts(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<country:string,salary:string>" in plan
    assert "Not(In(salary, [0,NA]))" in plan


def test_report_does_not_overwrite_existing_path(spark, survey_csv, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        survey.run_salary_stats(spark, survey_csv, str(tmp_path))
    assert Path(survey_csv).exists()


def test_partitioning_balances_rows_or_colocates_them_by_country(spark, tmp_path):
    with (tmp_path / "survey.csv").open("w", newline="") as file:
        rows = [
            {"country": "Aland" if n % 10 else "Bland", "salary": str(1 + n % 7)}
            for n in range(1000)
        ]
        csv.DictWriter(file, SURVEY_COLUMNS).writerows(rows)
    report_path = tmp_path / "report"
    balanced, by_country = survey.run_partition_comparison(
        spark, str(tmp_path / "survey.csv"), str(report_path)
    ).collect()
    assert balanced[:5] == ("standard", 500, 500, 1000, 14)
    assert by_country.rows_0 in (0, 100, 900, 1000)
    assert by_country[3:5] == (1000, 14)
    assert (
        read_output_text(report_path).splitlines()[0]
        == f"standard,500,500,{balanced.elapsed_ms}"
    )


def test_country_export_is_idempotent_and_supports_partition_pruning(
    spark, odd_dir, tmp_path
):
    export_path = str(tmp_path / "export")
    first_run_rows = survey.survey_country_export(spark, odd_dir, export_path).collect()
    assert_same_rows(
        survey.survey_country_export(spark, odd_dir, export_path), first_run_rows
    )
    assert spark.read.parquet(export_path).count() == sum(
        row.stored_rows for row in first_run_rows
    )

    for country, stored_rows, *_ in first_run_rows:
        assert (
            survey.read_country_responses(spark, export_path, country).count()
            == stored_rows
        )
    # Corrupt the files of all other countries, so the read succeeds only if it skips those partitions.
    for part_file in Path(export_path).glob("responses/*/*.parquet"):
        if not part_file.parent.name.startswith("country_folder=ALAND-"):
            part_file.write_bytes(b"spoilt")
    (response,) = survey.read_country_responses(spark, export_path, "ALAND").collect()
    assert response.asDict() == dict.fromkeys(SURVEY_COLUMNS) | RESPONSES[6]


def test_approximate_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    sql = f"""SELECT country, list(annual_salary ORDER BY annual_salary) FROM ({survey_sql.ANNUAL_SALARIES})
              WHERE country IS NOT NULL AND annual_salary IS NOT NULL GROUP BY country"""
    salaries = dict(select(data_dir, sql))
    rows = survey.approx_salary_quantiles(spark, data_dir).collect()
    assert {row.country: row.salaries for row in rows} == {
        key: len(values) for key, values in salaries.items()
    }
    for row in rows:
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [
                rank
                for rank, value in enumerate(salaries[row.country], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * row.salaries) for rank in ranks)
                <= 0.01 * row.salaries + 1
            )
