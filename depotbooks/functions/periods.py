"""Expressions for extracting, converting and formatting YYYY-MM month strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    nullif,
    regexp_extract,
    substring,
)


def extract_month_from_name(name: Column, pattern: str) -> Column:
    """Extract the month captured by ``pattern`` from a tab or file name. Return null unless the full name matches."""
    return nullif(regexp_extract(name, rf"\A{pattern}\z", 1), lit(""))


def first_day_of_month(month: Column | str) -> Column:
    return concat(month, lit("-01")).try_cast("date")


def month_of(date: Column) -> Column:
    return substring(date.cast("string"), 1, 7)


def year_of(month: Column | str) -> Column:
    return substring(month, 1, 4)


def month_label(month: Column | str) -> Column:
    """Format a month as the English label used in the Summary tab, such as 'Mar 2024'."""
    return date_format(first_day_of_month(month), "MMM yyyy")
