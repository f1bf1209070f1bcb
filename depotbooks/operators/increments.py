"""Incremental maintenance of the monthly summary from deltas, so a month is never recomputed from its lines.

A delta is a deduplicated line with a ``sign``: 1 for an insert, and -1 for a retraction when a duplicate on an
earlier source row supersedes it. Lines with the same fingerprint nearly always have the same values; when they
differ, the one with the lowest ``source_row`` is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from depotbooks.functions.money import MONEY_TYPE
from depotbooks.layout import BOOK_MONTH_KEY, LINE_VALUE_COLUMNS
from depotbooks.operators.marts import roll_up_rep_totals, region_revenue_aggregates
from depotbooks.operators.pricing import price_as_of
from depotbooks.operators.repeats import aggregate_by_line_key
from depotbooks.operators.reps import enrich_reps
from depotbooks.operators.shards import Shards
from depotbooks.session import spread

INVOICE_KEY = (*BOOK_MONTH_KEY, "invoice")
FIRST_OCCURRENCE_COLUMNS = (*BOOK_MONTH_KEY, "source_row", *LINE_VALUE_COLUMNS)

_LINE_STRUCT = f"struct(source_row, {', '.join(LINE_VALUE_COLUMNS)})"
_COUNT_COLUMNS = ("priced_lines", "units", "invoices", "pasted")


def compute_line_deltas(batch: DataFrame, prior_deltas: DataFrame) -> DataFrame:
    """Return the inserts and retractions caused by a batch's first occurrences, given the deltas of earlier batches."""
    first_occurrences = aggregate_by_line_key(
        _union_new_and_existing(batch, prior_deltas, *FIRST_OCCURRENCE_COLUMNS),
        arrived=(F.min, f"if(is_new, {_LINE_STRUCT}, NULL)"),
        standing=(F.min, f"if(is_new, NULL, {_LINE_STRUCT})"),
    )
    return (
        first_occurrences.filter(
            "standing IS NULL OR arrived.source_row < standing.source_row"
        )
        .selectExpr(
            *BOOK_MONTH_KEY, "stack(2, 1, arrived, -1, standing) AS (sign, line)"
        )
        .filter("line IS NOT NULL")
        .select(*BOOK_MONTH_KEY, "line.*", "sign")
    )


def compute_invoice_deltas(
    line_deltas: DataFrame, prior_deltas: DataFrame
) -> DataFrame:
    """Return ``invoices`` deltas: 1 when an invoice gains its first deduplicated line, -1 when it loses its last."""
    lines = _union_new_and_existing(
        line_deltas, prior_deltas, *INVOICE_KEY, "source_row", "sign"
    ).filter("invoice IS NOT NULL")
    line_counts = Shards(lines, keep_nulls=True).totals(
        "invoice", was=(F.sum, "if(is_new, 0, sign)"), now=(F.sum, "sign")
    )
    return line_counts.selectExpr(
        *BOOK_MONTH_KEY, "int(now > 0) - int(was > 0) AS invoices"
    ).filter("invoices != 0")


def compute_total_deltas(
    pasted_counts: DataFrame,
    line_deltas: DataFrame,
    prior_deltas: DataFrame,
    prices: DataFrame,
    reps: DataFrame,
) -> DataFrame:
    """Return a batch's deltas to the totals by month, rep and region. Invoice and pasted-row counts have a null rep."""
    shards = Shards(line_deltas, keep_nulls=True)
    # Null out product descriptions: no total uses them, and they would be carried along with every price version.
    pruned_prices = prices.withColumns(
        dict.fromkeys(("name", "category"), lit(None).cast("string"))
    )
    priced_lines = price_as_of(shards.lines, pruned_prices, shards.lookup)
    sales_deltas = enrich_reps(priced_lines, reps, look_up=shards.lookup).selectExpr(
        *BOOK_MONTH_KEY,
        "rep_name",
        "region",
        "sign * revenue AS revenue",
        "if(revenue IS NULL, 0, sign) AS priced_lines",
        "sign * bigint(qty) AS units",
    )
    invoice_deltas = compute_invoice_deltas(line_deltas, prior_deltas)
    return sales_deltas.unionByName(
        invoice_deltas, allowMissingColumns=True
    ).unionByName(pasted_counts, allowMissingColumns=True)


def aggregate_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = (expr(f"zeroifnull(sum({name})) AS {name}") for name in _COUNT_COLUMNS)
    revenue = expr(f"CAST(sum(revenue) AS {MONEY_TYPE}) AS revenue")
    return totals.groupBy(*BOOK_MONTH_KEY, "rep_name", "region").agg(
        revenue, *sum_exprs
    )


def build_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build the monthly summary, including the ``pasted`` row count. Revenue is null when there are no priced lines."""
    masked_totals = spread(totals, *BOOK_MONTH_KEY).withColumn(
        "revenue", expr("if(priced_lines > 0, revenue, NULL)")
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("revenue", "units", "invoices", "pasted")
    )
    rep_totals = masked_totals.groupBy(*BOOK_MONTH_KEY, "rep_name").agg(
        *sum_exprs, *region_revenue_aggregates()
    )
    return roll_up_rep_totals(rep_totals, ["pasted"]).drop("top_rep_revenue")


def _union_new_and_existing(
    new: DataFrame, existing: DataFrame, *columns: str
) -> DataFrame:
    return new.selectExpr(*columns, "true AS is_new").union(
        existing.selectExpr(*columns, "false")
    )
