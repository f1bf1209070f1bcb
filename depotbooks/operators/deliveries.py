"""Classification of delivered files. Outcomes depend on the set of files received, not on processing order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from depotbooks.layout import BOOK_MONTH_KEY, DROP_FILE_SUFFIX
from depotbooks.operators.joins import lookup, only
from depotbooks.operators.repeats import line_key
from depotbooks.operators.running import preceding_max
from depotbooks.operators.validation import summarize_drop_validation, valid_rows
from depotbooks.sinks.scratch import materialize

DROP_FILE_KEY = ("book_id", "file_name")

# An accepted file supplies its month's data, unless it is header-only and the month is loaded from another source.
SUPPLIES_MONTH = "outcome = 'accepted' AND NOT is_held_elsewhere"
IS_REJECTED = "outcome NOT IN ('accepted', 'superseded', 'waiting', 'ignored')"


def get_loaded_months(lines: DataFrame) -> DataFrame:
    """Return each book's loaded months, flagging those with lines from a source other than the month's drop file."""
    has_other_source = expr(
        f"bool_or(source != month || '{DROP_FILE_SUFFIX}') AS is_held_elsewhere"
    )
    return lines.groupBy(*BOOK_MONTH_KEY).agg(has_other_source)


def with_load_status(
    validation_results: DataFrame, loaded_months: DataFrame
) -> DataFrame:
    """Add the ``is_loaded`` flag for each file's book and the ``is_held_elsewhere`` flag for its month."""
    loaded_books = (
        loaded_months.select("book_id").distinct().withColumn("is_loaded", lit(True))
    )
    file_statuses = lookup(
        lookup(validation_results, loaded_books, ["book_id"]),
        loaded_months,
        BOOK_MONTH_KEY,
    )
    return file_statuses.fillna(False, ["is_loaded", "is_held_elsewhere"])


def with_outcomes(file_statuses: DataFrame) -> DataFrame:
    """Add each delivery's ``outcome``: its validation error, 'waiting', 'arrives_twice', 'superseded' or 'accepted'."""
    latest_valid = (
        file_statuses.filter("verdict = 'ok'")
        .groupBy(*DROP_FILE_KEY)
        .agg(expr("max(struct(arrived_at, file_id)) AS latest"))
    )
    outcome_expr = """CASE WHEN verdict != 'ok' THEN verdict
                      WHEN NOT is_loaded THEN 'waiting'
                      WHEN is_held_elsewhere AND good_rows > 0 THEN 'arrives_twice'
                      WHEN file_id != latest.file_id THEN 'superseded'
                      ELSE 'accepted' END"""
    return (
        lookup(file_statuses, latest_valid, DROP_FILE_KEY)
        .withColumn("outcome", expr(outcome_expr))
        .drop("latest")
    )


def find_redelivered_files(files: DataFrame) -> DataFrame:
    """Return the files whose name was delivered to the same book more than once, without reading their content."""
    return only(
        files,
        files.groupBy(*DROP_FILE_KEY)
        .count()
        .filter("count > 1")
        .select(*DROP_FILE_KEY),
    )


def redelivery_diff(validated: DataFrame) -> DataFrame:
    """Count unchanged, added and removed lines, duplicates included, between consecutive valid deliveries of a file."""
    order_columns = ["arrived_at", "file_id"]
    valid_files = (
        summarize_drop_validation(validated)
        .filter("verdict = 'ok'")
        .fillna(0, ["units"])
    )
    deliveries = valid_files.withColumn(
        "delivery", struct(*order_columns, "good_rows", "units")
    )
    hour_bucket = expr("unix_seconds(arrived_at) div 3600")
    pairs = materialize(
        preceding_max(
            deliveries,
            DROP_FILE_KEY,
            hour_bucket,
            order_columns,
            {"delivery": "previous"},
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "file_id",
            *DROP_FILE_KEY,
            "previous.file_id AS previous_file_id",
            "delivery",
            "previous",
        )
    )
    # A file is the newer side of at most one pair and the older side of at most one other.
    pair_sides = pairs.selectExpr(
        "file_id AS pair",
        "stack(2, file_id, true, previous_file_id, false) AS (side, is_newer)",
    )
    lines = valid_rows(validated).select(
        col("file_id").alias("side"), line_key().alias("line_key")
    )
    unchanged_counts = (
        lookup(lines, pair_sides, ["side"], "inner")
        .groupBy("pair", "line_key")
        .agg(expr("least(count_if(is_newer), count_if(NOT is_newer)) AS in_both"))
        .groupBy(col("pair").alias("file_id"))
        .agg(F.sum("in_both").alias("in_both"))
    )
    return pairs.join(unchanged_counts, "file_id", "left").selectExpr(
        "file_id",
        *DROP_FILE_KEY,
        "previous_file_id",
        "coalesce(in_both, 0) AS unchanged",
        "delivery.good_rows - unchanged AS added",
        "previous.good_rows - unchanged AS removed",
        "delivery.units - previous.units AS units_change",
    )
