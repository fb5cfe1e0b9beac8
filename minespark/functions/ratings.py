"""The star rating scale and rating validation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    trunc,
    unix_seconds,
)

# Rating scale bounds, and the cold-start prediction used when both the user and the business are unknown.
MIN_STARS = 1.0
MAX_STARS = 5.0
DEFAULT_STARS = 3.0

PAIR = ["user_id", "business_id"]
SECONDS_PER_DAY = 86_400


def has_ids() -> Column:
    return col("user_id").isNotNull() & col("business_id").isNotNull()


def is_in_star_range(stars: Column) -> Column:
    """Check whether a rating is within the scale. False for null and NaN."""
    return stars.isNotNull() & stars.between(MIN_STARS, MAX_STARS)


def is_valid_rating() -> Column:
    return has_ids() & is_in_star_range(col("stars"))


def is_valid_event() -> Column:
    return is_valid_rating() & col("rated_at").isNotNull()


def clip(prediction: Column) -> Column:
    return least(greatest(prediction, lit(MIN_STARS)), lit(MAX_STARS))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday that starts a timestamp's week in UTC."""
    return trunc(utc_day(timestamp), "week")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
