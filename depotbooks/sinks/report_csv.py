"""CSV exports of the Summary and Checks tables for all books, escaped against spreadsheet formula injection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace

from depotbooks.functions.money import MONEY_TYPE
from depotbooks.layout import (
    BOOK_MONTH_KEY,
    CHECKS_HEADER,
    COUNT_COLUMNS,
    EXPORT_KEY_HEADER,
    MONEY_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_HEADER,
)
from depotbooks.operators.report import summary_with_headers

_CHECKS_COLUMNS = (
    *BOOK_MONTH_KEY,
    "month_label",
    "status",
    "revenue_before",
    "revenue_now",
    "change",
    "why",
)

# Column name to CSV header mappings for each export.
_SUMMARY_HEADERS = dict(zip(SUMMARY_COLUMNS, EXPORT_KEY_HEADER + SUMMARY_HEADER))
_CHECKS_HEADERS = dict(zip(_CHECKS_COLUMNS, EXPORT_KEY_HEADER + CHECKS_HEADER))
_NUMBER_TYPES = {
    **dict.fromkeys(("book_id", *COUNT_COLUMNS), "bigint"),
    **dict.fromkeys((*MONEY_COLUMNS, "revenue_now", "change"), MONEY_TYPE),
}

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def escape_formulas(df: DataFrame) -> DataFrame:
    """Prefix strings that start with '=' with an apostrophe so that spreadsheets display them as text."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns(
        {name: regexp_replace(name, r"\A=", "'=") for name in string_columns}
    )


def write_summary_csv(summary_df: DataFrame, output_dir: str) -> None:
    _write(summary_with_headers(summary_df), output_dir)


def write_checks_csv(checks_df: DataFrame, output_dir: str) -> None:
    """Write the Checks CSV. Manually entered revenue keeps its sub-cent precision, or its original cell text."""
    formatted_revenue = regexp_replace(
        col("revenue_before").cast("string"), r"(\.[0-9]{2,}?)0*\z", "$1"
    )
    output_df = checks_df.withColumn(
        "revenue_before", coalesce("revenue_before_text", formatted_revenue)
    ).select(*_CHECKS_HEADERS)
    _write(
        output_df.sortWithinPartitions(*BOOK_MONTH_KEY).toDF(*_CHECKS_HEADERS.values()),
        output_dir,
    )


def read_summary_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    return _read(spark, _SUMMARY_HEADERS, input_dir)


def read_checks_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    return _read(spark, _CHECKS_HEADERS, input_dir)


def _write(df: DataFrame, output_dir: str) -> None:
    escape_formulas(df).write.options(**_CSV_OPTIONS).csv(output_dir)


def _read(spark: SparkSession, headers: dict[str, str], input_dir: str) -> DataFrame:
    schema = ", ".join(
        f"`{header}` {_NUMBER_TYPES.get(name, 'string')}"
        for name, header in headers.items()
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(input_dir).toDF(*headers)
