"""DuckDB reference queries for item-based collaborative filtering, by brute force over all co-rated pairs."""

from minespark.plans.ratings_sql import MERGED_RATINGS, RATINGS

WEIGHTS = """
weights AS MATERIALIZED (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS co_raters,
           sum(a.stars * b.stars) / (sum(a.stars) * sum(b.stars)) AS weight
    FROM ratings a JOIN ratings b USING (user_id) GROUP BY ALL)
"""


def predicted(
    input_table: str = "held_out", order: str = "DESC", sizes: str = "90"
) -> str:
    """Build CTEs that rank neighbours (``ranked``) and predict ratings (``predicted``) for ``input_table``."""
    return f"""
{RATINGS}, {WEIGHTS},
sizes AS (SELECT unnest([{sizes}]) AS neighbours),
ranked AS (
    SELECT user_id, business_id, neighbour_id, coalesce(weights.weight, 0) AS weight, neighbour_stars,
           CAST(row_number() OVER (PARTITION BY user_id, business_id
                                   ORDER BY coalesce(weights.weight, 0) {order}, neighbour_id) AS INT) AS rank
    FROM (SELECT DISTINCT user_id, business_id FROM {input_table})
    JOIN ratings AS rated(user_id, neighbour_id, neighbour_stars) USING (user_id)
    LEFT JOIN weights USING (business_id, neighbour_id)),
estimates AS (
    SELECT user_id, business_id, neighbours, sum(weight * neighbour_stars) / sum(weight) AS estimate
    FROM ranked JOIN sizes ON rank <= neighbours JOIN business_means USING (business_id)
    GROUP BY user_id, business_id, neighbours, business_mean
    HAVING sum(weight) > 0 AND estimate - business_mean > 1e-9),
predicted AS (
    SELECT asked.*, least(greatest(coalesce(estimate, user_mean, business_mean, 3), 1), 5) AS prediction,
           CASE WHEN estimate IS NOT NULL THEN 'neighbours' WHEN user_mean IS NOT NULL THEN 'user'
                WHEN business_mean IS NOT NULL THEN 'business' ELSE 'default' END AS basis
    FROM (SELECT *, unnest([{sizes}]) AS neighbours FROM {input_table}) asked
    LEFT JOIN estimates USING (user_id, business_id, neighbours)
    LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id))
"""


RMSE = "sqrt(avg((prediction - stars) ^ 2))"

LEAST_SIMILAR_PREDICTIONS = (
    f"WITH {predicted(order='ASC')} SELECT * EXCLUDE (neighbours) FROM predicted"
)

NEIGHBOURHOODS = f"""
WITH {predicted()}
SELECT user_id, business_id, rank, neighbour_id, weight, neighbour_stars FROM ranked WHERE rank <= 90
"""

ERROR_BANDS = f"""
WITH {predicted()},
bands AS (SELECT CAST(range AS INT) AS band FROM range(5))
SELECT band, '>=' || band || if(band < 4, ' and <' || (band + 1), '') AS label, count(line_id) AS predictions,
       (SELECT count(*) FROM predicted) AS scored, (SELECT {RMSE} FROM predicted) AS rmse
FROM bands LEFT JOIN predicted ON band = floor(round(abs(prediction - stars), 9)) GROUP BY band
"""

ERRORS_BY_SIZE = f"""
WITH {predicted(sizes="5, 10, 30, 90")}
SELECT neighbours, count(line_id) AS scored, count(*) FILTER (basis = 'neighbours') AS from_neighbours,
       {RMSE} AS rmse, avg(abs(prediction - stars)) AS mae
FROM sizes LEFT JOIN predicted USING (neighbours) GROUP BY neighbours
"""

ERRORS_BY_ACTIVITY = f"""
WITH {predicted()}
SELECT CASE WHEN review_count IS NULL THEN 'unknown' WHEN review_count < 10 THEN 'low'
            WHEN review_count < 100 THEN 'medium' ELSE 'high' END AS activity,
       basis, count(*) AS scored, {RMSE} AS rmse, avg(stars) AS mean_stars, avg(prediction) AS mean_prediction
FROM predicted LEFT JOIN user_profiles USING (user_id) GROUP BY ALL
"""

ITEM_WEIGHTS = f"""
WITH {RATINGS}, {WEIGHTS}
SELECT business_id AS business_a, neighbour_id AS business_b, co_raters, weight
FROM weights WHERE business_id < neighbour_id
"""

_NEAREST = """
nearest AS (
    SELECT business_id,
           CAST(row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, neighbour_id) AS INT) AS rank,
           neighbour_id, weight, co_raters
    FROM weights WHERE business_id <> neighbour_id QUALIFY rank <= 90)
"""

TOP_NEIGHBOURS = f"WITH {RATINGS}, {WEIGHTS}, {_NEAREST} SELECT * FROM nearest"

RECOMMENDATIONS = f"""
WITH {RATINGS}, {WEIGHTS}, {_NEAREST},
scores AS (
    SELECT user_id, neighbour_id AS business_id, round(sum(weight * stars), 9) AS score
    FROM ratings JOIN nearest USING (business_id) GROUP BY user_id, neighbour_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id) AS INT) AS rank,
       business_id, score
FROM scores ANTI JOIN ratings USING (user_id, business_id) QUALIFY rank <= 10
"""

AFFECTED_WEIGHTS = f"""
WITH {MERGED_RATINGS}, {WEIGHTS},
touched AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
           sum(a.stars * b.stars) / (sum(a.stars) * sum(b.stars)) AS weight
    FROM merged a JOIN merged b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY ALL HAVING bool_or(a.has_event OR b.has_event))
SELECT touched.*, weights.weight AS previous_weight
FROM touched LEFT JOIN weights ON business_id = business_a AND neighbour_id = business_b
"""
