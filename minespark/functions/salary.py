"""Parsing of free-text survey answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    bround,
    lit,
    replace,
    split,
    trim,
    when,
)

from minespark.functions.numbers import DECIMAL_NUMBER

# Sentinel values for an unanswered question and for a missing salary.
UNANSWERED = "NA"
NO_SALARY = (UNANSWERED, "0")
# Pay periods per year. Any other period is treated as yearly.
MONTHS_PER_YEAR = 12
WEEKS_PER_YEAR = 52

# Twelve integer digits: amounts of 1e12 or more overflow and become null.
_AMOUNT_TYPE = "decimal(34, 22)"


def is_answered(answer: Column) -> Column:
    return answer.isNotNull() & ~answer.isin("", UNANSWERED)


def parse_selected_options(answer: Column) -> Column:
    """Return the distinct options in a multi-select answer."""
    return array_except(split(answer, ";"), lit(["", UNANSWERED]))


def has_salary(salary: Column) -> Column:
    """Check whether a salary was entered, even if it cannot be parsed."""
    return salary.isNotNull() & ~salary.isin(*NO_SALARY)


def parse_amount(salary: Column) -> Column:
    """Parse text such as ``' 1,200.50'`` or ``'1e+05'`` as an exact decimal; null if malformed or at least 1e12."""
    text = trim(replace(salary, lit(",")))
    # Check the magnitude as a double first: an extreme exponent would stall the decimal cast.
    magnitude = when(text.rlike(DECIMAL_NUMBER), F.abs(text.try_cast("double")))
    return (
        when(magnitude < 1e-22, lit("0"))
        .when(magnitude <= 1e12, text)
        .try_cast(_AMOUNT_TYPE)
    )


def annualise(amount: Column, period: Column, weeks: int = WEEKS_PER_YEAR) -> Column:
    """Return the annual amount, truncated toward zero."""
    periods_per_year = (
        when(period == "Monthly", MONTHS_PER_YEAR)
        .when(period == "Weekly", weeks)
        .otherwise(1)
    )
    return (amount * periods_per_year.cast("decimal(3, 0)")).cast("long")


def mean_to_cents(amount: Column) -> Column:
    """Aggregate to the mean, rounded half to even at two decimals. Decimal sums make it exact and order-independent."""
    return bround(avg(amount.cast("decimal(28, 10)")), 2).cast("double")
