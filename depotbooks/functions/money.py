"""Exact arithmetic and formatting for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(31,2)"

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = Decimal("0.005")


def to_money(amount: Column) -> Column:
    """Cast ``amount`` to the money type, rounding half away from zero to the nearest cent."""
    return amount.cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    return to_money(coalesce(amount, lit(0)))


def average_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to the nearest cent, or null if ``count`` is 0.

    Spark limits a decimal quotient to nine places, which can cause double rounding near a half cent for counts in
    the millions. Subtracting the remainder first makes the quotient exact to a tenth of a cent.
    """
    divisible_total = total - try_mod(total, count * Decimal("0.001"))
    return to_money(try_divide(divisible_total, count))


def format_money(amount: Column | str) -> Column:
    """Format an amount like 1,234.50 or -8.00, regardless of locale."""
    return format_number(amount, 2)


def format_signed_money(amount: Column) -> Column:
    """Format an amount with an explicit sign, like +1,234.50 or -8.00. Return an empty string for zero."""
    formatted = format_money(amount)
    return (
        when(amount > 0, concat(lit("+"), formatted))
        .when(amount < 0, formatted)
        .otherwise("")
    )
