"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

# Matches a number in ASCII digits, with optional sign, decimal point and exponent.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def round_to_nine_decimals(value: Column) -> Column:
    """Round a non-negative value half up, so that floating-point error from summation order cannot break a tie.

    ``round`` gives the same result but creates a ``BigDecimal`` per row, which is many times slower.
    """
    shifted = value * 1e9 + 0.5
    nearest = rint(shifted)
    return (nearest - (nearest > shifted).cast("double")) / 1e9


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below ``threshold`` with 0, e.g. to remove cancellation error from a distance that should be 0."""
    return when(value < threshold, 0.0).otherwise(value)
