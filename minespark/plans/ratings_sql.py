"""DuckDB reference queries for the rating summary jobs."""

IS_VALID = "user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5"

RATINGS = f"""
ratings AS MATERIALIZED (
    SELECT user_id, business_id, arg_max(stars, line_id) AS stars FROM ratings_train WHERE {IS_VALID} GROUP BY ALL),
held_out AS (SELECT line_id, user_id, business_id, stars FROM ratings_test WHERE {IS_VALID}),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM ratings GROUP BY ALL),
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM ratings GROUP BY ALL)
"""

EVENTS = f"""
counted AS (
    SELECT DISTINCT event_id, user_id, business_id, stars, rated_at FROM rating_feed
    WHERE {IS_VALID} AND rated_at IS NOT NULL),
newest AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC, event_id DESC) = 1)
"""

MERGED_RATINGS = f"""
{RATINGS}, {EVENTS},
merged AS MATERIALIZED (
    SELECT user_id, business_id, coalesce(newest.stars, ratings.stars) AS stars, ratings.stars AS previous_stars,
           event_id IS NOT NULL AS has_event
    FROM ratings FULL JOIN newest USING (user_id, business_id))
"""


def _quality_query(source: str) -> str:
    return f"""
SELECT '{source}' AS source, count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL OR business_id IS NULL) AS null_ids,
       total_rows - null_ids - count(*) FILTER ({IS_VALID}) AS bad_stars,
       count(DISTINCT user_id) FILTER ({IS_VALID}) AS users,
       count(DISTINCT business_id) FILTER ({IS_VALID}) AS businesses,
       count(DISTINCT (user_id, business_id)) FILTER ({IS_VALID}) AS pairs,
       count(*) FILTER ({IS_VALID}) - pairs AS repeats,
       (SELECT count(*) FROM ratings SEMI JOIN held_out USING (user_id, business_id)) AS shared_pairs
FROM ratings_{source}
"""


QUALITY_REPORT = (
    f"WITH {RATINGS} {_quality_query('train')} UNION ALL {_quality_query('test')}"
)

ID_CODES = """
WITH lines AS (SELECT * FROM ratings_train UNION ALL SELECT * FROM ratings_test),
ids AS (SELECT 'user' AS kind, user_id AS id FROM lines UNION SELECT 'business', business_id FROM lines)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS code FROM ids WHERE id IS NOT NULL
"""

BUSINESS_MEANS = f"""
WITH {RATINGS}
SELECT business_id, count(*) AS ratings, avg(stars) AS mean_stars FROM ratings GROUP BY business_id
"""

USER_HISTORIES = f"""
WITH {RATINGS}
SELECT user_id, list(business_id ORDER BY business_id) AS businesses, list(stars ORDER BY business_id) AS stars,
       count(*) AS ratings, avg(stars) AS mean_stars
FROM ratings GROUP BY user_id
"""

COLD_START_STATUS = f"""
WITH {RATINGS}
SELECT held_out.*,
       CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'cold_both'
            WHEN user_mean IS NULL THEN 'cold_user' WHEN business_mean IS NULL THEN 'cold_business'
            ELSE 'warm' END AS status,
       ratings.stars IS NOT NULL AS pair_seen
FROM held_out LEFT JOIN ratings USING (user_id, business_id)
LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
"""

MEAN_PREDICTIONS = f"""
WITH {RATINGS}
SELECT held_out.*, coalesce(user_mean, business_mean, 3) AS prediction,
       CASE WHEN user_mean IS NOT NULL THEN 'user' WHEN business_mean IS NOT NULL THEN 'business'
            ELSE 'default' END AS basis
FROM held_out LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
"""
