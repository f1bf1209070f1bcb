"""Estimates and likely explanations for manual review."""

from pyspark.sql import DataFrame, SparkSession

from depotbooks.learning import forecast, quantities, reps
from depotbooks.operators import marts, remainders
from depotbooks.sources.tables import (
    LINES,
    REPS,
    SUMMARY_ROWS,
    read_raw,
    read_table,
    read_tables,
)


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each book's actual revenue in the latest three months with a forecast based on earlier months."""
    return forecast.backtest_revenue(marts.build_sales_fact(read_raw(spark, data_dir)))


def suggest_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rep for lines with no match in the rep list, and for the latest month's lines as a test set."""
    return reps.suggest_reps(*read_tables(spark, data_dir, LINES, REPS))


def odd_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose quantity is an outlier for the product and customer, and suggest a correction."""
    return quantities.find_quantity_outliers(read_table(spark, data_dir, LINES))


def unexplained_line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the few lines or data entry errors that best account for each unexplained month's residual."""
    return remainders.explain_residuals(
        read_raw(spark, data_dir), read_table(spark, data_dir, SUMMARY_ROWS)
    )
