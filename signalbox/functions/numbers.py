"""Strict number parsing and exact ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_bigint(text: Column) -> Column:
    """Parse an integer with an optional sign and ``.0`` suffix. Return null on invalid input or 64-bit overflow."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def to_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. A plain Spark cast would also accept 'NaN' or '1d'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def cast_feed_column(text: Column, type_name: str) -> Column:
    """Cast cleaned text to the declared type of a feed column."""
    if type_name == "string":
        return text
    return {"bigint": to_bigint, "double": to_double}[type_name](text)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without the precision loss of doubles."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimals, or null if ``total`` is 0.

    Uses integer arithmetic because a double cannot exactly represent a rounding tie such as 1.005.
    """
    return F.when(
        total > 0, F.call_function("div", part * 20000 + total, total * 2) / 100.0
    )


def invert_sort_order(number: Column | str) -> Column:
    """Reverse the sort order of integers with bitwise NOT, which is its own inverse and cannot overflow."""
    return F.bitwise_not(number)
