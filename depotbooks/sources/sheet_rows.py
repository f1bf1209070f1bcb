"""Exports that arrive already split into rows of text cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from depotbooks.functions.periods import extract_month_from_name
from depotbooks.layout import DROP_FILE_PATTERN, SALES_TAB_PATTERN
from depotbooks.sources.drops import is_csv


def as_exports(sheet_rows_df: DataFrame) -> DataFrame:
    """Convert sheet rows to the sales validation input schema.

    If the source name contains no month, a tab is marked 'skipped' as a non-sales tab and a drop is marked 'bad_name'.
    """
    source = col("source")
    month = when(
        is_csv("source"), extract_month_from_name(source, DROP_FILE_PATTERN)
    ).otherwise(extract_month_from_name(source, SALES_TAB_PATTERN))
    return sheet_rows_df.withColumns(
        {"is_drop": is_csv("source"), "month": month}
    ).withColumn(
        "screening",
        expr("CASE WHEN month IS NULL THEN if(is_drop, 'bad_name', 'skipped') END"),
    )
