"""Monthly revenue impact of duplicate lines and stale prices.

The legacy workbook counted every pasted line at the product's earliest price. With each effect defined as rebuilt
minus legacy, the revenue variance is

    - (duplicates at the earliest price) + (deduplicated lines x (effective price - earliest price)) + a residual.

Only deduplicated lines have a price effect, so a line is never attributed to both causes.
"""

from pyspark.sql import DataFrame

from depotbooks.functions.money import MONEY_TYPE
from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.marts import Breakdown

REPEATED_PASTE = "repeated_paste"
STALE_PRICE = "stale_price"

# SQL expressions that format the summary and evidence messages for each cause.
REPEAT_SUMMARY = """format_string(
    '%s lines were pasted twice, adding %s of revenue that never happened.',
    repeats, format_number(-repeat_effect, 2))"""
REPEAT_EVIDENCE = "format_string('%s, rows %s-%s repeat earlier lines exactly', repeat_source, first_row, last_row)"
STALE_SUMMARY = """format_string(
    '%s products were priced at their old price; the new prices from Products were never used, '
    'understating revenue by %s.',
    price_groups, format_number(price_effect, 2))"""
STALE_EVIDENCE = """format_string(
    '%s %s: %s sold at %s instead of %s',
    key.product_code, coalesce(key.product_name, ''), qty, string(key.legacy_price), string(key.unit_price))"""

_REVENUE_EFFECT_EXPR = "qty * (if(key.is_repeat, 0, key.unit_price) - key.legacy_price)"
_REPEAT_FILTER = "FILTER (WHERE key.is_repeat)"
_STALE_PRICE_FILTER = "FILTER (WHERE NOT key.is_repeat)"

# Lines affected by either cause, grouped by product and price. Evidence is reported per group, not per sale.
CAUSE_BREAKDOWN = Breakdown(
    key="""CASE WHEN if(is_repeat_paste, is_listed, unit_price != legacy_price) THEN struct(
        is_repeat_paste AS is_repeat, if(is_repeat_paste, source, NULL) AS source,
        product_code, unit_price, product_name, legacy_price) END""",
    figures={
        "repeats": f"sum(lines) {_REPEAT_FILTER}",
        "repeat_effect": f"CAST(coalesce(sum({_REVENUE_EFFECT_EXPR}) {_REPEAT_FILTER}, 0) AS {MONEY_TYPE})",
        "first_row": f"min(first_row) {_REPEAT_FILTER}",
        "last_row": f"max(last_row) {_REPEAT_FILTER}",
        "repeat_source": "min(key.source)",
        "price_groups": f"count(*) {_STALE_PRICE_FILTER}",
        "price_effect": f"CAST(coalesce(sum({_REVENUE_EFFECT_EXPR}) {_STALE_PRICE_FILTER}, 0) AS {MONEY_TYPE})",
        "price_evidence": f"sort_array(collect_list(struct(key, {STALE_EVIDENCE} AS line)) {_STALE_PRICE_FILTER}).line",
    },
)


def repeat_effect(priced_lines: DataFrame) -> DataFrame:
    """Return the monthly count, revenue effect and row range of duplicate lines for listed products.

    Months without such duplicates are omitted. ``priced_lines`` does not need to be enriched with reps.
    """
    return CAUSE_BREAKDOWN.months(priced_lines.filter("is_repeat_paste")).selectExpr(
        *BOOK_MONTH_KEY,
        "repeats",
        "repeat_effect AS revenue_effect",
        "first_row",
        "last_row",
        "repeat_source AS source",
        f"{REPEAT_SUMMARY} AS summary",
        f"{REPEAT_EVIDENCE} AS evidence",
    )


def compute_stale_price_detail(modelled_lines: DataFrame) -> DataFrame:
    """Aggregate sales that the legacy workbook left at the earliest price, by month, product and effective price."""
    return CAUSE_BREAKDOWN.groups(
        modelled_lines.filter("NOT is_repeat_paste")
    ).selectExpr(
        *BOOK_MONTH_KEY,
        "key.product_code",
        "key.product_name",
        "key.unit_price",
        "key.legacy_price",
        "qty",
        f"CAST({_REVENUE_EFFECT_EXPR} AS {MONEY_TYPE}) AS revenue_effect",
        f"{STALE_EVIDENCE} AS evidence",
    )


def compute_stale_price_effect(modelled_lines: DataFrame) -> DataFrame:
    """Return the revenue effect of stale prices per affected month, with one evidence line per product and price."""
    return CAUSE_BREAKDOWN.months(
        modelled_lines.filter("NOT is_repeat_paste")
    ).selectExpr(
        *BOOK_MONTH_KEY,
        "price_groups",
        "price_effect AS revenue_effect",
        f"{STALE_SUMMARY} AS summary",
        "array_join(price_evidence, chr(10)) AS evidence",
    )
