"""Per-book report workbooks, with a Summary tab in the original layout and a Checks tab listing what changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from depotbooks.layout import (
    CHECKS_HEADER,
    CHECKS_TAB,
    COUNT_COLUMNS,
    MEASURES,
    MONEY_COLUMNS,
    SUMMARY_HEADER,
    SUMMARY_TAB,
)
from depotbooks.operators.report import report_checks, report_summary
from depotbooks.session import spread
from depotbooks.sinks.files import book_subfolder, write_files
from depotbooks.sinks.xlsx import AMOUNT, HEADING, TITLE, serialize_workbook
from depotbooks.sources.storage import with_content
from depotbooks.sources.workbooks import (
    SUMMARY_TAB_WIDTHS,
    read_cell_grid,
    parse_cell_values,
)
from depotbooks.sources.xlsx import NUMBER, TEXT

INDEX = "index"

REPORT_TITLE = "Book %s: sales by month"
REPORT_NOTE = (
    "Rebuilt from the monthly exports on every run, so changes made here will be lost."
)

# Column widths, in characters.
_SUMMARY_WIDTHS = [11, 15, 11, 11, 13, 15, 15, 15, 28]
_CHECKS_WIDTHS = [11, 13, 16, 16, 14, 120]


def write_report_workbooks(findings_df: DataFrame, report_dir: str) -> DataFrame:
    """Write ``<report_dir>/<shard>/<book id>.xlsx`` for each book in ``findings_df``, collecting months per book only.

    Returns each ``book_id`` and ``path``, which are also written to the table ``<report_dir>/index``.
    """
    summary_columns = ("month_label", *MEASURES.values())
    cell_types = "".join(
        AMOUNT if name in MONEY_COLUMNS else NUMBER if name in COUNT_COLUMNS else TEXT
        for name in summary_columns
    )
    # Manually entered revenue may be text, in which case it is shown verbatim.
    revenue_before = coalesce(
        "revenue_before_text", col("revenue_before").cast("string")
    )
    revenue_before_type = when(isnull("revenue_before_text"), AMOUNT).otherwise(TEXT)
    month_struct = struct(
        "month",
        _row([col(name) for name in summary_columns], lit(cell_types)).alias("figures"),
        _row(
            [
                col("month_label"),
                col("status"),
                revenue_before,
                col("revenue_now"),
                col("change"),
                col("why"),
            ],
            concat(lit(TEXT * 2), revenue_before_type, lit(AMOUNT * 2 + TEXT)),
        ).alias("check"),
    )
    summary_header_rows = array(
        _row([format_string(REPORT_TITLE, "book_id")], lit(TITLE)),
        _literal_row([REPORT_NOTE], TEXT),
        _literal_row([""], TEXT),
        _literal_row(SUMMARY_HEADER, HEADING),
    )
    tabs = array(
        _tab(
            SUMMARY_TAB, _SUMMARY_WIDTHS, concat(summary_header_rows, "months.figures")
        ),
        _tab(
            CHECKS_TAB,
            _CHECKS_WIDTHS,
            concat(array(_literal_row(CHECKS_HEADER, HEADING)), "months.check"),
        ),
    )
    workbooks_df = (
        spread(
            report_summary(report_checks(findings_df, *MEASURES.values())), "book_id"
        )
        .groupBy("book_id")
        .agg(sort_array(collect_list(month_struct)).alias("months"))
        .select(
            format_string("%s/%s.xlsx", book_subfolder(), "book_id").alias("path"),
            tabs.alias("tabs"),
        )
    )
    written_df = write_files(
        workbooks_df, report_dir, lambda row: serialize_workbook(row["tabs"])
    )
    book_id = (
        regexp_extract("path", r"/(-?[0-9]+)\.xlsx\z", 1)
        .cast("bigint")
        .alias("book_id")
    )
    written_df.select(book_id, "path").write.parquet(f"{report_dir}/{INDEX}")
    return read_report_index(findings_df.sparkSession, report_dir)


def read_report_index(spark: SparkSession, report_dir: str) -> DataFrame:
    return spark.read.schema("book_id bigint, path string").parquet(
        f"{report_dir}/{INDEX}"
    )


def read_report_workbooks(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return one row per non-empty report cell, excluding the Summary tab's title and note."""
    workbooks_df = with_content(
        spread(read_report_index(spark, report_dir), "book_id"), report_dir
    )
    return (
        parse_cell_values(
            read_cell_grid(
                workbooks_df, SUMMARY_TAB_WIDTHS | {CHECKS_TAB: len(CHECKS_HEADER)}
            )
        )
        .filter(f"source != '{SUMMARY_TAB}' OR source_row > 2")
        .selectExpr(
            "book_id",
            "source",
            "source_row",
            "posexplode_outer(cells) AS (position, cell)",
        )
        .filter("cell IS NOT NULL")
        .selectExpr(
            "book_id",
            "source AS tab",
            "int(source_row) AS sheet_row",
            "position + 1 AS sheet_column",
            "cell.num AS number_value",
            "cell.text AS text_value",
        )
    )


def _row(values: Sequence[Column], cell_types: Column) -> Column:
    return struct(
        array(*(value.cast("string") for value in values)).alias("cells"),
        cell_types.alias("kinds"),
    )


def _literal_row(values: Sequence[str], cell_type: str) -> Column:
    return _row([lit(value) for value in values], lit(cell_type * len(values)))


def _tab(name: str, widths: list[int], rows: Column) -> Column:
    return struct(
        lit(name).alias("name"), lit(widths).alias("widths"), rows.alias("rows")
    )
