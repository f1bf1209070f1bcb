"""Monthly revenue forecasts per book, used to validate new months that have no manually entered total.

The model is revenue = book level x seasonal factor of the calendar month. Seasonal factors are pooled across books,
so even a book with three months of history gets a full-year seasonal profile. Levels and seasonal factors are
fitted alternately. All sums use decimals, so the forecasts do not depend on how the rows are partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, element_at, expr, max_by, month

from depotbooks.functions.periods import first_day_of_month
from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.sinks.scratch import materialize

FITTING_PASSES = 2
# Prior weight, in average months, that shrinks seasonal factors with few observations towards 1.
SEASON_PRIOR_MONTHS = 1


def backtest_revenue(
    fact_df: DataFrame, test_months: int = 3, min_history_months: int = 3
) -> DataFrame:
    """Forecast the latest ``test_months`` from earlier months, alongside the ``actual`` and ``last_known`` revenue."""
    priced_df = fact_df.filter("unit_price IS NOT NULL")
    revenue_df = materialize(
        priced_df.groupBy(*BOOK_MONTH_KEY).agg(F.sum("revenue").alias("revenue"))
    )
    latest_months = (
        revenue_df.select("month").distinct().orderBy(desc("month")).take(test_months)
    )
    is_test = col("month").isin([row.month for row in latest_months])
    return (
        forecast_revenue(revenue_df.filter(~is_test), revenue_df.filter(is_test))
        .filter(col("history") >= min_history_months)
        .selectExpr(*BOOK_MONTH_KEY, "revenue AS actual", "last_known", "forecast")
    )


def forecast_revenue(history_df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Add a ``forecast`` column to ``months_df``, keeping only books with revenue in ``history_df``."""
    factor = _get_seasonal_factor(fit_seasonal_factors(history_df))
    books_df = history_df.groupBy("book_id").agg(
        (F.sum("revenue") / F.sum(factor)).alias("level"),
        count("*").alias("history"),
        max_by("revenue", "month").alias("last_known"),
    )
    return (
        months_df.join(books_df, "book_id")
        .withColumn("forecast", (col("level") * factor).cast("double"))
        .drop("level")
    )


def fit_seasonal_factors(history_df: DataFrame) -> list[Decimal]:
    """Fit and return the twelve seasonal factors, starting with January."""
    factors = [Decimal(1)] * 12
    book_window = Window.partitionBy("book_id")
    for _ in range(FITTING_PASSES):
        level = F.sum("revenue").over(book_window) / F.sum(
            _get_seasonal_factor(factors)
        ).over(book_window)
        monthly_totals = (
            history_df.filter("revenue > 0")
            .withColumn("level", level)
            .groupBy(month(first_day_of_month("month")).alias("calendar_month"))
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("level").alias("level"),
                count("*").alias("months"),
            )
            .take(12)
        )
        for row in monthly_totals:
            prior = SEASON_PRIOR_MONTHS * row.level / row.months
            factors[row.calendar_month - 1] = (row.revenue + prior) / (
                row.level + prior
            )
    return factors


def _get_seasonal_factor(factors: list[Decimal]) -> Column:
    factors_sql = ", ".join(
        f"CAST({factor:.9f} AS decimal(18,9))" for factor in factors
    )
    return element_at(expr(f"array({factors_sql})"), month(first_day_of_month("month")))
