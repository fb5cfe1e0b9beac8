"""DuckDB SQL equivalent of the user feature vector job."""

FEATURE_VECTORS = """
WITH complete AS (
    SELECT user_id, CAST(review_count AS DOUBLE) AS a, CAST(useful AS DOUBLE) AS b, average_stars AS c
    FROM user_profiles WHERE review_count IS NOT NULL AND useful IS NOT NULL AND isfinite(average_stars))
SELECT user_id, [a, b, c] AS features,
       [coalesce((a - avg(a) OVER ()) / nullif(stddev_pop(a) OVER (), 0), 0),
        coalesce((b - avg(b) OVER ()) / nullif(stddev_pop(b) OVER (), 0), 0),
        coalesce((c - avg(c) OVER ()) / nullif(stddev_pop(c) OVER (), 0), 0)] AS scaled
FROM complete
"""
