"""Low-dimensional dense vectors stored as array columns."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. False for null, NaN and positive or negative infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < float("inf"))


def dot(left: Column, right: Column, width: int) -> Column:
    """Return the dot product, unrolled because higher-order functions do not support whole-stage codegen."""
    return reduce(add, (left[i] * right[i] for i in range(width)))
