"""DuckDB reference queries for the ingestion and upsert jobs."""

from minespark.plans.ratings_sql import MERGED_RATINGS

_TRIMMED_FIELDS = (
    "list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(13)))"
)

SURVEY_LINE_STATUS = """
WITH split AS (
    SELECT line_id, line, regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*|),)*') AS closed,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1),
               lambda field: nullif(replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                                    || regexp_replace(field, '^"([^"]|"")*"', ''), '')) AS fields
    FROM survey_lines),
marked AS (
    SELECT line_id, CASE WHEN coalesce(line, '') = '' THEN 'blank'
                         WHEN NOT closed OR len(fields) <> 129 THEN 'malformed'
                         WHEN fields[1] = 'Respondent' THEN 'header' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS kept
    FROM split)
SELECT line_id, status, kept[1] AS respondent, kept[4] AS country, kept[53] AS salary,
       kept[54] AS salary_type, kept[129] AS remarks,
       CAST(len(list_filter(kept, lambda field: field <> 'NA')) AS INT) AS answered
FROM marked
"""

RATING_LINE_STATUS = rf"""
WITH split AS (
    SELECT line_id, line, {_TRIMMED_FIELDS} AS fields,
           first_value(line) OVER (PARTITION BY file_name ORDER BY line_id) AS header
    FROM rating_lines),
marked AS (
    SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN line = header THEN 'header'
                   WHEN len(fields) < 3 THEN 'short' WHEN '' IN (fields[1], fields[2]) THEN 'no_id'
                   WHEN regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?')
                        AND TRY_CAST(fields[3] AS DOUBLE) BETWEEN 1 AND 5 THEN 'ok'
                   ELSE 'bad_stars' END AS status
    FROM split)
SELECT line_id, status, if(status = 'ok', fields[1], NULL) AS user_id,
       if(status = 'ok', fields[2], NULL) AS business_id,
       if(status = 'ok', TRY_CAST(fields[3] AS DOUBLE), NULL) AS stars
FROM marked
"""

BASKET_LINE_STATUS = f"""
WITH split AS (SELECT line_id, line, {_TRIMMED_FIELDS} AS fields FROM basket_lines),
marked AS (
    SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN len(fields) < 2 THEN 'short'
                   WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+')
                        OR TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
                   WHEN fields[2] = '' THEN 'no_word' ELSE 'ok' END AS status
    FROM split)
SELECT line_id, status, if(status = 'ok', TRY_CAST(fields[1] AS BIGINT), NULL) AS review_id,
       if(status = 'ok', fields[2], NULL) AS word
FROM marked
"""

# DuckDB uses the first value of a duplicate JSON key, not the last, so this query assumes no duplicate keys.
USER_LINE_STATUS = """
WITH parsed AS (SELECT line_id, CASE WHEN json_valid(line) THEN line END AS record FROM user_lines),
marked AS (
    SELECT line_id, CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(record, '$.user_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
        WHEN json_type(record, '$.review_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
          OR json_type(record, '$.useful') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
          OR json_type(record, '$.average_stars') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'bad_value' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN record END AS kept
    FROM parsed)
SELECT line_id, status, kept ->> '$.user_id' AS user_id,
       CAST(kept ->> '$.review_count' AS BIGINT) AS review_count,
       CAST(kept ->> '$.useful' AS BIGINT) AS useful,
       CAST(kept ->> '$.average_stars' AS DOUBLE) AS average_stars
FROM marked
"""

RATINGS_AFTER_MERGE = f"""
WITH {MERGED_RATINGS}
SELECT user_id, business_id, stars, previous_stars,
       CASE WHEN previous_stars IS NULL THEN 'inserted' WHEN stars <> previous_stars THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged
"""

PROFILES_AFTER_MERGE = f"""
WITH delivered AS (
    SELECT user_id, review_count, useful, average_stars FROM ({USER_LINE_STATUS}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1)
SELECT *, if(user_id IN (SELECT user_id FROM user_profiles), 'replaced', 'inserted') AS change FROM delivered
UNION ALL
SELECT user_id, review_count, useful, average_stars, 'kept'
FROM user_profiles ANTI JOIN delivered USING (user_id)
"""
