"""The sixteen data quality checks. Each yields a DataFrame of violations, and a book with none may be published."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from depotbooks.functions.money import MONEY_TYPE
from depotbooks.layout import BOOK_MONTH_KEY, REGION_COLUMNS, REGIONS
from depotbooks.operators.joins import anti_join
from depotbooks.operators.marts import (
    select_fact_rows,
    build_enriched_lines,
    monthly_summary,
)
from depotbooks.operators.pricing import stage_prices
from depotbooks.operators.repeats import fingerprint
from depotbooks.operators.reps import stage_reps
from depotbooks.session import spread
from depotbooks.sinks.scratch import materialize
from depotbooks.sources.tables import RawTables

STAGED_LINES = "stg_sales_lines"
STAGED_PRICES = "stg_products"
STAGED_REPS = "stg_reps"
FACT = "fct_sales_lines"
SUMMARY = "mart_monthly_summary"

# Check definitions: the not-null and unique columns of each model, the model referenced by each foreign key
# of a sales line, and the accepted values for rep columns.
NOT_NULL_COLUMNS = {
    STAGED_LINES: ("line_key", "product_code"),
    STAGED_PRICES: ("unit_price",),
    STAGED_REPS: ("rep_code",),
    FACT: ("line_key", "unit_price", "region"),
    SUMMARY: ("month",),
}
UNIQUE_KEYS = {STAGED_REPS: "rep_code", FACT: "line_key", SUMMARY: "month"}
FOREIGN_KEYS = {"product_code": STAGED_PRICES, "rep_code": STAGED_REPS}
ACCEPTED_VALUES = {"region": REGIONS}

# The columns of the enriched lines that the summary and the checks read.
CHECKED_COLUMNS = (
    *BOOK_MONTH_KEY,
    "source_row",
    "line_key",
    "invoice",
    "qty",
    "unit_price",
    "revenue",
    "rep_name",
    "region",
    "is_repeat_paste",
)

_CHECK_STATS_KEY = ("book_id", "field", "value")
_REGION_TOTAL = f"CAST({' + '.join(REGION_COLUMNS.values())} AS {MONEY_TYPE})"
_TOTALS_MISMATCH = (
    "revenue != line_revenue OR units != line_units OR region_total != revenue"
)

# Maps each check to a SQL expression for its failure count in one row of the check statistics.
_FAILURE_COUNT_EXPRS = {
    **{
        ("not_null", f"{model}.{column}"): f"{model}_without_{column}"
        for model, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    },
    **{
        (
            "unique",
            f"{model}.{column}",
        ): f"int(field = '{column}' AND value IS NOT NULL AND {model} > 1)"
        for model, column in UNIQUE_KEYS.items()
    },
    **{
        (
            "relationships",
            f"{STAGED_LINES}.{column}",
        ): f"if(field = '{column}' AND value IS NOT NULL AND {model} IS NULL, {STAGED_LINES}, 0)"
        for column, model in FOREIGN_KEYS.items()
    },
    **{
        (
            "accepted_values",
            f"{STAGED_REPS}.{column}",
        ): f"int(field = '{column}' AND value NOT IN {values})"
        for column, values in ACCEPTED_VALUES.items()
    },
    (
        "line_accounting",
        FACT,
    ): f"int(field = 'month' AND {STAGED_LINES} != zeroifnull(modelled))",
    (
        "summary_adds_up",
        SUMMARY,
    ): f"int(line_units IS NOT NULL AND ({_TOTALS_MISMATCH}))",
}


def _stage_for_checks(raw: RawTables) -> dict[str, DataFrame]:
    """Return the staging models by name, omitting columns that no check reads and that would require a shuffle."""
    return {
        STAGED_LINES: fingerprint(raw.lines),
        STAGED_PRICES: stage_prices(raw.prices),
        STAGED_REPS: stage_reps(raw.reps),
    }


def materialize_for_checks(raw: RawTables) -> DataFrame:
    return materialize(build_enriched_lines(raw).select(*CHECKED_COLUMNS))


def build_all_models(raw: RawTables) -> dict[str, DataFrame]:
    """Return all five models by name. The fact table is materialized once, with only the columns the checks read."""
    fact = select_fact_rows(materialize_for_checks(raw))
    return _stage_for_checks(raw) | {FACT: fact, SUMMARY: monthly_summary(fact)}


def find_null_values(rows: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per null in ``columns``, with its month and source row if the model has them."""
    targets = ", ".join(
        f"if({column} IS NULL, '{model}.{column}', NULL)" for column in columns
    )
    return rows.filter(
        " OR ".join(f"{column} IS NULL" for column in columns)
    ).selectExpr(
        "book_id",
        f"explode(array_compact(array({targets}))) AS target",
        "month" if "month" in rows.columns else "string(NULL) AS month",
        "source_row" if "source_row" in rows.columns else "bigint(NULL) AS source_row",
    )


def find_duplicate_values(rows: DataFrame, model: str, column: str) -> DataFrame:
    """Return the non-null values of ``column`` that occur more than once within a book."""
    return (
        rows.filter(isnotnull(column))
        .groupBy("book_id", column)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .select(
            "book_id", _target(model, column), col(column).alias("value"), "occurrences"
        )
    )


def find_orphan_rows(
    rows: DataFrame, model: str, column: str, reference_table: DataFrame
) -> DataFrame:
    """Return the rows whose non-null foreign key ``column`` has no match in ``reference_table`` for the same book."""
    orphans = anti_join(
        rows.filter(isnotnull(column)),
        reference_table.select("book_id", column).distinct(),
    )
    return orphans.select(
        "book_id",
        _target(model, column),
        "month",
        "source_row",
        col(column).alias("value"),
    )


def find_unaccepted_values(
    rows: DataFrame, model: str, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each book's non-null values of ``column`` that are not in ``accepted``."""
    return (
        rows.filter(~col(column).isin(*accepted))
        .groupBy("book_id", _target(model, column), col(column).alias("value"))
        .agg(count("*").alias("occurrences"), F.min("source_row").alias("first_row"))
    )


def not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        find_null_values(rows, model, NOT_NULL_COLUMNS[model])
        for model, rows in models.items()
    )


def unique(models: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        find_duplicate_values(rows, model, UNIQUE_KEYS[model])
        for model, rows in models.items()
        if model in UNIQUE_KEYS
    )


def relationships(raw: RawTables) -> DataFrame:
    return _union(
        find_orphan_rows(raw.lines, STAGED_LINES, *reference)
        for reference in _reference_tables(raw).items()
    )


def accepted_values(reps: DataFrame) -> DataFrame:
    return _union(
        find_unaccepted_values(reps, STAGED_REPS, column, values)
        for column, values in ACCEPTED_VALUES.items()
    )


def line_accounting(raw_lines: DataFrame, modelled: DataFrame) -> DataFrame:
    """Find months whose raw row count differs from fact rows plus duplicates, meaning a join dropped or fanned out rows."""
    raw_counts = raw_lines.groupBy(*BOOK_MONTH_KEY).agg(count("*").alias("pasted"))
    modelled_counts = modelled.groupBy(*BOOK_MONTH_KEY).agg(
        expr("count_if(is_repeat_paste) AS repeats"),
        expr("count_if(NOT is_repeat_paste) AS kept"),
    )
    return (
        raw_counts.join(modelled_counts, list(BOOK_MONTH_KEY), "left")
        .fillna(0, ["repeats", "kept"])
        .filter("pasted != kept + repeats")
    )


def summary_adds_up(summary: DataFrame, fact: DataFrame) -> DataFrame:
    """Find months whose summary differs from the fact totals, or whose regions, if all non-null, do not sum to revenue."""
    fact_totals = fact.groupBy(*BOOK_MONTH_KEY).agg(
        F.sum("revenue").alias("line_revenue"), F.sum("qty").alias("line_units")
    )
    return (
        summary.join(fact_totals, list(BOOK_MONTH_KEY))
        .selectExpr(
            *BOOK_MONTH_KEY,
            "revenue",
            "line_revenue",
            "units",
            "line_units",
            f"{_REGION_TOTAL} AS region_total",
        )
        .filter(_TOTALS_MISMATCH)
    )


def gate(raw: RawTables, modelled: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per book and check with its ``failures`` count and whether the book passed every check.

    ``modelled`` (the enriched lines) and ``summary`` must have been built from ``raw``; they are not recomputed.
    """
    result_structs = ", ".join(
        f"named_struct('test', '{test}', 'target', '{target}', 'failures', zeroifnull(sum({failure_expr})))"
        for (test, target), failure_expr in _FAILURE_COUNT_EXPRS.items()
    )
    by_book = (
        _compute_check_stats(raw, modelled, summary)
        .groupBy("book_id")
        .agg(expr(f"array({result_structs}) AS results"))
    )
    return by_book.selectExpr(
        "book_id", "inline(results)", "array_max(results.failures) = 0 AS book_passed"
    )


def _compute_check_stats(
    raw: RawTables, modelled: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute each model's row counts, null counts and sums per book, ``field`` and ``value`` (e.g. a month or code).

    The raw lines are scanned once and the enriched lines twice, the second time for their fingerprints.
    A combined statistics row is far wider than the stored rows. Each model is therefore pre-aggregated on its own few
    columns, and the union is repartitioned before aggregating, or a task reading a few MB would hold millions of wide rows.
    """
    staged = _stage_for_checks(raw)
    non_duplicate_filter = "FILTER (WHERE NOT is_repeat_paste)"
    fact_stats = modelled.groupBy(
        "book_id", lit("month").alias("field"), col("month").alias("value")
    ).agg(
        count("*").alias("modelled"),
        expr(f"sum(revenue) {non_duplicate_filter} AS line_revenue"),
        expr(f"sum(qty) {non_duplicate_filter} AS line_units"),
        *(
            expr(
                f"count_if({column} IS NULL) {non_duplicate_filter} AS {FACT}_without_{column}"
            )
            for column in NOT_NULL_COLUMNS[FACT]
        ),
    )
    duplicate_keys = find_duplicate_values(
        select_fact_rows(modelled), FACT, UNIQUE_KEYS[FACT]
    )
    partial_stats = [
        _sum_counts(
            _explode_field_counts(
                staged[STAGED_LINES], STAGED_LINES, ["month", *FOREIGN_KEYS]
            )
        ),
        _sum_counts(
            _explode_field_counts(
                staged[STAGED_PRICES], STAGED_PRICES, ["product_code"]
            )
        ),
        _sum_counts(
            _explode_field_counts(
                staged[STAGED_REPS], STAGED_REPS, ["rep_code", *ACCEPTED_VALUES]
            )
        ),
        fact_stats,
        duplicate_keys.selectExpr(
            "book_id",
            f"'{UNIQUE_KEYS[FACT]}' AS field",
            "value",
            f"occurrences AS {FACT}",
        ),
        _explode_field_counts(
            summary,
            SUMMARY,
            ["month"],
            "revenue",
            "units",
            f"{_REGION_TOTAL} AS region_total",
        ),
    ]
    passthrough_columns = (
        "revenue",
        "units",
        "region_total",
        "line_revenue",
        "line_units",
    )
    return _sum_counts(
        spread(_union(partial_stats), *_CHECK_STATS_KEY), passthrough_columns
    )


def _explode_field_counts(
    rows: DataFrame, model: str, fields: Sequence[str], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot ``fields`` into rows with a count of 1 for ``model``. Only the first field's row carries the null counts."""
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    null_count_exprs = (
        f"int(field = '{fields[0]}' AND {name} IS NULL) AS {model}_without_{name}"
        for name in NOT_NULL_COLUMNS[model]
    )
    stacked = rows.selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (field, value)"
    )
    return stacked.selectExpr(
        "book_id",
        "field",
        "value",
        f"1 AS {model}",
        *null_count_exprs,
        *passthrough_exprs,
    )


def _sum_counts(rows: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Sum the counts per book, field and value. ``passthrough_columns`` come from a single row and are not summed."""
    measure_columns = rows.columns[len(_CHECK_STATS_KEY) :]
    aggregates = (
        expr(f"{'max' if name in passthrough_columns else 'sum'}({name}) AS {name}")
        for name in measure_columns
    )
    return rows.groupBy(*_CHECK_STATS_KEY).agg(*aggregates)


def _reference_tables(raw: RawTables) -> dict[str, DataFrame]:
    tables = {STAGED_PRICES: stage_prices(raw.prices), STAGED_REPS: raw.reps}
    return {column: tables[model] for column, model in FOREIGN_KEYS.items()}


def _target(model: str, column: str) -> Column:
    return lit(f"{model}.{column}").alias("target")


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
