"""Stage each book's sales rep table and join it to the lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from depotbooks.operators.joins import Lookup, lookup

REP_KEY = ("book_id", "rep_code")


def stage_reps(reps: DataFrame) -> DataFrame:
    return reps.selectExpr(
        "book_id", "source_row", "rep_code", "name AS rep_name", "region"
    )


def enrich_reps(
    lines: DataFrame, reps: DataFrame, where: str = "true", look_up: Lookup = lookup
) -> DataFrame:
    """Add ``rep_name`` and ``region`` to the lines that satisfy ``where``, producing one row per matching rep row.

    Join fan-out on duplicate rep codes is intentional: the data quality checks catch it, whereas picking one
    row would hide the error in the rep table.
    """
    return look_up(lines, stage_reps(reps).drop("source_row"), REP_KEY, where=where)


def count_fact_rows(rows: DataFrame, reps: DataFrame) -> DataFrame:
    """Add ``fact_rows``, the number of rows ``enrich_reps`` produces for a line with this book and rep code."""
    rep_counts = reps.groupBy(*REP_KEY).agg(count("*").alias("fact_rows"))
    return lookup(rows, rep_counts, REP_KEY).fillna(1, ["fact_rows"])


def rep_first_match(lines: DataFrame, reps: DataFrame) -> DataFrame:
    """Add ``rep_row``, ``rep_name`` and ``region`` from the first matching rep row, like a spreadsheet lookup."""
    first_matches = (
        stage_reps(reps)
        .groupBy(*REP_KEY)
        .agg(
            expr("min(struct(source_row AS rep_row, rep_name, region))").alias("first")
        )
        .select(*REP_KEY, "first.*")
    )
    return lookup(lines, first_matches, REP_KEY)
