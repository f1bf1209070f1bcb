"""The sales fact table and the per-book marts aggregated from it."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, when

from depotbooks.functions.money import MONEY_TYPE, average_money
from depotbooks.functions.periods import month_label
from depotbooks.layout import (
    BOOK_MONTH_KEY,
    COUNT_COLUMNS,
    REGION_COLUMNS,
    REGIONS,
    SUMMARY_COLUMNS,
)
from depotbooks.operators.pricing import price_as_of
from depotbooks.operators.repeats import (
    flag_duplicates_in_shards,
    drop_flagged_duplicates,
)
from depotbooks.operators.reps import enrich_reps
from depotbooks.operators.shards import Shards
from depotbooks.sources.tables import RawTables

FACT_COLUMNS = (
    "book_id",
    "line_key",
    "month",
    "sale_date",
    "invoice",
    "customer",
    "product_code",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "revenue",
    "rep_code",
    "rep_name",
    "region",
    "source",
    "source_row",
)

_INTERMEDIATE_COLUMNS = ("shard", "stripe", "original_row")
_TOP_REP_AGG = "min(struct(-revenue AS negated, rep_name)) FILTER (WHERE rep_name IS NOT NULL AND revenue IS NOT NULL)"
_TOP_REP_EXPRS = ("best.rep_name AS top_rep", "-best.negated AS top_rep_revenue")
_GROUP_AGGREGATES = {
    "qty": "sum(qty)",
    "lines": "count(*)",
    "first_row": "min(source_row)",
    "last_row": "max(source_row)",
}


def build_enriched_lines(raw: RawTables) -> DataFrame:
    """Flag duplicate lines, price every line as of its sale date, and join reps to the non-duplicates.

    Lines with no matching price or rep are retained. The non-duplicates form the fact table; duplicates are kept
    because the data quality checks and the reconciliation must account for them. The lines are shuffled once.
    """
    shards = Shards.of_stored(raw.lines)
    priced = price_as_of(flag_duplicates_in_shards(shards), raw.prices, shards.lookup)
    return enrich_reps(priced, raw.reps, "NOT is_repeat_paste", shards.lookup).drop(
        *_INTERMEDIATE_COLUMNS
    )


def priced_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Flag duplicates and price the lines like ``build_enriched_lines``, but skip the rep join."""
    shards = Shards.of_stored(lines)
    return price_as_of(flag_duplicates_in_shards(shards), prices, shards.lookup).drop(
        *_INTERMEDIATE_COLUMNS
    )


def select_fact_rows(enriched_lines: DataFrame) -> DataFrame:
    """Drop flagged duplicates and select the fact columns present in ``enriched_lines``."""
    return drop_flagged_duplicates(enriched_lines).select(
        *(column for column in FACT_COLUMNS if column in enriched_lines.columns)
    )


def build_sales_fact(raw: RawTables) -> DataFrame:
    """Build the fact table: deduplicated lines priced as of the sale date, with product, rep and lineage columns."""
    return select_fact_rows(build_enriched_lines(raw))


def region_revenue_aggregates() -> list[Column]:
    """Return one revenue aggregate per known region, which is null if the region has no priced sales."""
    return [
        _revenue_where(f"region = '{region}'").alias(column)
        for region, column in REGION_COLUMNS.items()
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up subtotals of revenue, regional revenue, units and invoices."""
    money_aggs = {
        column: f"CAST(sum({column}) AS {MONEY_TYPE})"
        for column in ("revenue", *REGION_COLUMNS.values())
    }
    return _aliased_exprs(
        money_aggs | {column: f"sum({column})" for column in COUNT_COLUMNS}
    )


def with_label_and_average(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "month_label": month_label("month"),
            "avg_invoice": average_money(col("revenue"), col("invoices")),
        }
    )


class Breakdown(NamedTuple):
    """An additional grouping of each month's lines, and the metrics to compute from its groups.

    ``key`` is a SQL expression for the grouping key; a null excludes the line. ``figures`` maps metric names to SQL
    aggregates over the groups, which expose ``key``, ``qty``, ``lines``, ``first_row`` and ``last_row``.
    """

    key: str
    figures: Mapping[str, str]

    def groups(self, enriched_lines: DataFrame) -> DataFrame:
        keyed = enriched_lines.withColumn("key", expr(self.key)).filter(
            "key IS NOT NULL"
        )
        return keyed.groupBy(*BOOK_MONTH_KEY, "key").agg(
            *_aliased_exprs(_GROUP_AGGREGATES)
        )

    def months(self, enriched_lines: DataFrame) -> DataFrame:
        return (
            self.groups(enriched_lines)
            .groupBy(*BOOK_MONTH_KEY)
            .agg(*_aliased_exprs(self.figures))
        )


def aggregate_monthly_metrics(
    lines: DataFrame, breakdown: Breakdown | None = None
) -> DataFrame:
    """Aggregate the Summary metrics per book and month, plus ``top_rep_revenue`` and any ``breakdown`` metrics.

    ``lines`` is the fact table or the enriched lines. A single pass aggregates by rep, by invoice and by the optional
    breakdown key. Totals and the top rep then come from the rep rows, and the invoice count from the invoice rows,
    so the lines of a very large month never land in a single partition.
    """
    not_duplicate = (
        "NOT is_repeat_paste" if "is_repeat_paste" in lines.columns else "true"
    )
    projections = [
        (not_duplicate, ["rep_name", "region", "revenue", "units"]),
        (not_duplicate, ["invoice"]),
    ]
    group_keys = ["rep_name", "region", "invoice"]
    breakdown_aggs = {}
    sum_aggs = {
        "revenue": "sum(revenue) FILTER (WHERE revenue IS NOT NULL)",
        "units": "sum(units)",
    }
    lines = lines.withColumn("units", col("qty"))
    if breakdown:
        projections.append(("key IS NOT NULL", ["key", "qty", "source_row"]))
        lines = lines.withColumn("key", expr(breakdown.key))
        group_keys = [*group_keys, "key"]
        breakdown_aggs = breakdown.figures
    by_rep = (
        _stack(lines, projections)
        .groupBy(*BOOK_MONTH_KEY, *group_keys)
        .agg(*_aliased_exprs(sum_aggs | _GROUP_AGGREGATES if breakdown else sum_aggs))
        .groupBy(*BOOK_MONTH_KEY, "rep_name")
        .agg(
            *_aliased_exprs(
                {**sum_aggs, "invoices": "count(invoice)", **breakdown_aggs}
            ),
            *region_revenue_aggregates(),
        )
    )
    return roll_up_rep_totals(by_rep, breakdown_aggs)


def roll_up_rep_totals(
    by_rep: DataFrame, extra_columns: Collection[str] = ()
) -> DataFrame:
    """Roll up per-rep totals to monthly metrics. ``extra_columns`` pass through from the row with a null rep name."""
    passthrough_aggs = {
        name: f"first({name}) FILTER (WHERE rep_name IS NULL)" for name in extra_columns
    }
    by_month = by_rep.groupBy(*BOOK_MONTH_KEY).agg(
        *rollup_aggregates(),
        *_aliased_exprs({"best": _TOP_REP_AGG, **passthrough_aggs}),
    )
    summary = with_label_and_average(by_month.selectExpr("*", *_TOP_REP_EXPRS))
    return summary.select(*SUMMARY_COLUMNS, "top_rep_revenue", *extra_columns)


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Rebuild each book's Summary tab. Reps are grouped by name, and a top rep tie goes to the name that sorts first."""
    return aggregate_monthly_metrics(fact).drop("top_rep_revenue")


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Return the monthly summary without the region and rep columns."""
    return aggregate_monthly_metrics(fact).select(
        *BOOK_MONTH_KEY, "month_label", "revenue", "units", "invoices", "avg_invoice"
    )


def top_reps(fact: DataFrame) -> DataFrame:
    """Return the rep that ``revenue_by_rep`` ranks first, without a full ranking. Months with no top rep are omitted."""
    by_rep = fact.groupBy(*BOOK_MONTH_KEY, "rep_name").agg(
        F.sum("revenue").alias("revenue")
    )
    by_month = (
        by_rep.groupBy(*BOOK_MONTH_KEY)
        .agg(expr(_TOP_REP_AGG).alias("best"))
        .filter("best IS NOT NULL")
    )
    return by_month.selectExpr(*BOOK_MONTH_KEY, *_TOP_REP_EXPRS)


def region_pivot(fact: DataFrame) -> DataFrame:
    """Pivot monthly revenue by region, with ``unlisted`` for unknown regions and ``no_region`` for nulls."""
    return fact.groupBy(*BOOK_MONTH_KEY).agg(
        *region_revenue_aggregates(),
        _revenue_where(
            " AND ".join(f"region != '{region}'" for region in REGIONS)
        ).alias("unlisted"),
        _revenue_where("region IS NULL").alias("no_region"),
    )


def revenue_by_rep(fact: DataFrame) -> DataFrame:
    """Return monthly revenue per rep name with its rank in ``place``, which is null if the name or revenue is null."""
    is_rankable = expr("rep_name IS NOT NULL AND rep_revenue IS NOT NULL")
    rank_window = Window.partitionBy(*BOOK_MONTH_KEY).orderBy(
        is_rankable.desc(), desc("rep_revenue"), "rep_name"
    )
    return (
        fact.groupBy(*BOOK_MONTH_KEY, "rep_name")
        .agg(F.sum("revenue").alias("rep_revenue"), count("*").alias("lines"))
        .withColumn("place", when(is_rankable, row_number().over(rank_window)))
    )


def _revenue_where(condition: str) -> Column:
    # FILTER skips the row entirely, whereas summing a null would still rewrite the wide decimal buffer.
    return expr(f"CAST(sum(revenue) FILTER (WHERE {condition}) AS {MONEY_TYPE})")


def _stack(
    lines: DataFrame, projections: Sequence[tuple[str, Sequence[str]]]
) -> DataFrame:
    """Expand each line into one row per matching ``(condition, columns)`` projection, nulling the others' columns."""
    columns = [
        column for _, projected_columns in projections for column in projected_columns
    ]
    stack_args = []
    for condition, projected_columns in projections:
        stack_args += [
            condition,
            *(column if column in projected_columns else "NULL" for column in columns),
        ]
    stack_expr = f"stack({len(projections)}, {', '.join(stack_args)}) AS (applies, {', '.join(columns)})"
    return lines.selectExpr(*BOOK_MONTH_KEY, stack_expr).filter("applies")


def _aliased_exprs(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
