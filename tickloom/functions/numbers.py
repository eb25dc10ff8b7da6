"""Validation and parsing helpers for numeric feed values. None of them raise on invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

from tickloom.functions.expressions import as_column

# Spark's cast also accepts `NaN`, `Infinity`, `1d` and hexadecimal floats, all of which match
# this pattern. Once matches are excluded, the cast accepts exactly the decimal numbers.
_NON_DECIMAL_PATTERN = r"[^0-9.eE+ -]"


def is_finite(number: Column | str) -> Column:
    """Check that `number` is neither NaN nor infinite. Spark orders NaN above infinity."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def is_positive(number: Column | str) -> Column:
    """Check whether `number` is finite and greater than zero."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column | str) -> Column:
    """Return `number` if it is finite, otherwise null."""
    return when(is_finite(number), as_column(number))


def positive_or_null(number: Column | str) -> Column:
    """Return `number` if it is finite and greater than zero, otherwise null."""
    return when(is_positive(number), as_column(number))


def clamp(number: Column | str, limit: float) -> Column:
    """Clamp a non-null number to the range `[-limit, limit]`."""
    return greatest(least(number, lit(limit)), lit(-limit))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid.

    An exponent and surrounding spaces are allowed.
    """
    return when(~text.rlike(_NON_DECIMAL_PATTERN), text.try_cast("double"))


def is_digits(text: Column, max_digits: int | None = None) -> Column:
    """Check whether `text` is a non-empty string of ASCII digits, up to `max_digits` if set."""
    return text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z")


def parse_digits(text: Column, max_digits: int | None = None) -> Column:
    """Parse a string of ASCII digits as a long, returning null if it is invalid."""
    return when(is_digits(text, max_digits), text.try_cast("long"))
