"""DuckDB SQL equivalents of the survey jobs."""

SALARY_ROWS = r"""
responses AS (SELECT * FROM survey_responses WHERE country IS DISTINCT FROM 'Country'),
cleaned AS (
    SELECT respondent, country, currency, tools, salary, salary_type,
           trim(replace(salary, ',', ''), ' ') AS text
    FROM responses WHERE salary NOT IN ('NA', '0')),
salaries AS (
    SELECT * EXCLUDE (text), CAST(trunc(
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(text AS DECIMAL(28, 16)) END
        * CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END) AS BIGINT) AS annual_salary
    FROM cleaned)
"""

# Round the mean half to even using integer arithmetic: add one cent if the remainder is more than half,
# or if it is exactly half and the number of cents is odd.
_CENTS = "(abs(sum(annual_salary)) * 100 // nullif(count(annual_salary), 0))"
_REMAINDER = "(abs(sum(annual_salary)) * 100 % nullif(count(annual_salary), 0))"
SALARY_AGGREGATES = f"""
count(*) AS responses, min(annual_salary) AS min_salary, max(annual_salary) AS max_salary,
CAST(sign(sum(annual_salary))
     * ({_CENTS} + CAST(2 * {_REMAINDER} + {_CENTS} % 2 > count(annual_salary) AS INT)) AS DOUBLE) / 100
    AS avg_salary
"""

ANNUAL_SALARIES = f"""
WITH {SALARY_ROWS}
SELECT respondent, country, salary, salary_type, annual_salary FROM salaries
"""

SALARY_PAIR_COUNTS = f"""
WITH {SALARY_ROWS}
SELECT country, salary, count(*) AS responses FROM salaries GROUP BY ALL
"""

SALARY_ROLLUP = f"""
WITH {SALARY_ROWS}
SELECT false AS is_subtotal, currency, country, {SALARY_AGGREGATES} FROM salaries GROUP BY currency, country
UNION ALL
SELECT true, currency, NULL, {SALARY_AGGREGATES} FROM salaries GROUP BY currency
"""

TOOL_SALARIES = f"""
WITH {SALARY_ROWS},
ticks AS (SELECT *, unnest(list_distinct(string_split(tools, ';'))) AS tool FROM salaries)
SELECT currency, tool, {SALARY_AGGREGATES} FROM ticks WHERE tool NOT IN ('', 'NA') GROUP BY currency, tool
"""

ROBUST_SALARY_STATS = f"""
WITH {SALARY_ROWS},
sorted AS (
    SELECT country, count(*) AS n, list(annual_salary ORDER BY annual_salary) AS amounts
    FROM salaries WHERE country IS NOT NULL AND annual_salary IS NOT NULL GROUP BY country),
quartiles AS (
    SELECT country, n, amounts[(n + 3) // 4] AS q1, amounts[(n + 1) // 2] AS median,
           amounts[(3 * n + 3) // 4] AS q3, unnest(amounts) AS amount
    FROM sorted),
marked AS (SELECT *, amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1) AS outlier FROM quartiles)
SELECT country, n AS salaries, q1, median, q3, count(*) FILTER (outlier) AS outliers,
       avg(amount) FILTER (NOT outlier) AS trimmed_mean
FROM marked GROUP BY ALL
"""

QUESTION_COVERAGE = """
WITH records AS (
    SELECT list_value(*COLUMNS(*)) AS answers FROM survey_responses WHERE country IS DISTINCT FROM 'Country'),
cells AS (SELECT unnest(range(129)) AS col_pos, unnest(answers) AS answer FROM records),
tallies AS (SELECT col_pos, answer, count(*) AS n FROM cells WHERE answer NOT IN ('', 'NA') GROUP BY ALL)
SELECT col_pos, column_name, question, CAST(coalesce(sum(n), 0) AS BIGINT) AS answered,
       CAST((SELECT count(*) FROM records) - coalesce(sum(n), 0) AS BIGINT) AS missing,
       count(answer) AS distinct_answers, first(answer ORDER BY n DESC, answer) AS top_answer,
       coalesce(max(n), 0) AS top_count
FROM survey_questions LEFT JOIN tallies USING (col_pos)
WHERE col_pos BETWEEN 0 AND 128 GROUP BY col_pos, column_name, question
"""

COUNTRY_EXPORT_COUNTS = """
SELECT nullif(country, '') AS country, count(*) AS stored_rows, count(DISTINCT respondent) AS respondents,
       count(*) FILTER (salary NOT IN ('NA', '0')) AS with_salary
FROM survey_responses WHERE country IS DISTINCT FROM 'Country' GROUP BY 1
"""
