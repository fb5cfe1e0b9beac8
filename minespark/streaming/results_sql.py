"""DuckDB reference queries for the expected streaming results after all input has been processed."""

from minespark.plans.baskets_sql import DISTINCT_WORDS, WORD_PAIRS
from minespark.plans.itemcf_sql import RMSE, predicted
from minespark.plans.ratings_sql import EVENTS, MERGED_RATINGS
from minespark.plans.survey_sql import SALARY_AGGREGATES, SALARY_ROWS

SALARY_STATS = f"""
WITH {SALARY_ROWS}
SELECT country, {SALARY_AGGREGATES} FROM salaries WHERE country IS NOT NULL GROUP BY country
"""

LATEST_RATINGS = (
    f"WITH {EVENTS} SELECT user_id, business_id, event_id, stars, rated_at FROM newest"
)

REVISED_BUSINESS_MEANS = f"""
WITH {MERGED_RATINGS}
SELECT business_id, count(*) AS ratings, avg(stars) AS mean_stars FROM merged GROUP BY business_id
"""

_UTC_DAY = "CAST(make_timestamp(epoch_us(rated_at)) AS DATE)"

DAILY_RATINGS = f"""
WITH {EVENTS}
SELECT business_id, {_UTC_DAY} AS day, count(*) AS events, avg(stars) AS mean_stars FROM counted GROUP BY ALL
"""

DAILY_PREDICTION_ERRORS = f"""
WITH {EVENTS}, {predicted("counted")}
SELECT {_UTC_DAY} AS day, count(*) AS scored, count(*) FILTER (basis IN ('business', 'default')) AS cold,
       {RMSE} AS rmse
FROM predicted GROUP BY ALL
"""

FREQUENT_PAIRS = f"""
WITH {DISTINCT_WORDS}, {WORD_PAIRS}
SELECT * FROM pairs WHERE support >= 2 AND support * 100 >= (SELECT baskets FROM total)
"""
