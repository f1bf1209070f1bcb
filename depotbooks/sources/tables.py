"""The input tables and their declared schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from depotbooks.sinks.partitions import Reach
from depotbooks.sinks.warehouse import Warehouse

LINES = "pasted_lines"
PRICES = "price_rows"
REPS = "rep_rows"
SUMMARY_ROWS = "summary_rows"
PRICE_EDITS = "price_edits"
SHEET_ROWS = "sheet_rows"
WORKBOOK_FILES = "workbook_files"
DROP_FILES = "drop_files"

RAW_TABLE_NAMES = (LINES, PRICES, REPS)

SCHEMAS = {
    LINES: """book_id bigint, month string, source string, source_row bigint, sale_date date, invoice string,
        customer string, product_code string, qty int, rep_code string""",
    PRICES: """book_id bigint, code string, name string, category string, unit_price decimal(10,2),
        effective_from date, source_row bigint""",
    REPS: "book_id bigint, rep_code string, name string, region string, source_row bigint",
    SUMMARY_ROWS: "book_id bigint, source_row bigint, cells array<struct<num: decimal(28,8), text: string, day: date>>",
    PRICE_EDITS: """edit_id bigint, book_id bigint, source_row bigint, edited_at timestamp, is_cleared boolean,
        code string, name string, category string, unit_price decimal(10,2), effective_from date""",
    SHEET_ROWS: "book_id bigint, source string, source_row bigint, cells array<string>",
    WORKBOOK_FILES: "book_id bigint, file_name string, content binary",
    DROP_FILES: "file_id bigint, book_id bigint, file_name string, arrived_at timestamp, content binary",
}


class RawTables(NamedTuple):
    """The three typed tables that books are ingested into, and the inputs to every model."""

    lines: DataFrame
    prices: DataFrame
    reps: DataFrame


def read_tables(
    spark: SparkSession, input_dir: str, *names: str, reach: Reach | None = None
) -> list[DataFrame]:
    """Read tables from the current release in ``input_dir``, falling back to ``<name>.parquet`` if unpublished.

    This lets one job's output serve as the next job's input. If ``reach`` is given, files outside it are pruned.
    """
    snapshot = Warehouse(spark, input_dir).current()

    def read_parquet(name: str) -> DataFrame:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")
        return reach.narrow(df, None) if reach else df

    return [
        snapshot.read(name, reach) if name in snapshot else read_parquet(name)
        for name in names
    ]


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return read_tables(spark, input_dir, name)[0]


def read_raw(spark: SparkSession, input_dir: str) -> RawTables:
    return RawTables(*read_tables(spark, input_dir, *RAW_TABLE_NAMES))
