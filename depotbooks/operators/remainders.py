"""Diagnose the residual of each unexplained month.

Part of a residual can be measured directly: lookups that matched the wrong price row, unpriced lines, and lines
duplicated by the rep join. The rest is the difference between the reported revenue and the legacy formula total.
That part can only be explained heuristically, and a candidate is returned only if it matches to the cent.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    lit,
    row_number,
    translate,
)

from depotbooks.functions.money import MONEY_TYPE, to_money, money_or_zero
from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.joins import lookup, only
from depotbooks.operators.marts import priced_lines
from depotbooks.operators.old_rules import find_fill_cutoffs
from depotbooks.operators.reconcile import findings_from_raw
from depotbooks.operators.reported import reported_revenues
from depotbooks.operators.reps import count_fact_rows
from depotbooks.sinks.scratch import materialize
from depotbooks.sources.tables import RawTables

# User-facing hint for each explanation kind, most likely first. The order breaks ties when ranking explanations.
HINTS = {
    "revenue_not_a_number": "The Revenue cell holds no number, so there is no gap for the causes to explain.",
    "already_corrected": "The typed revenue equals the rebuilt one, so someone corrected it by hand.",
    "lookup_order": "This product's uppermost price row is not its earliest, so the old lookup found another price.",
    "unpriced_lines": "No price is in force for these sales, but the old lookup priced them.",
    "blank_first_price": "This product's earliest price is blank, so its sales were missing from the old total.",
    "doubled_rep": "This rep code is listed more than once, so the rebuilt total counts its lines again.",
    "short_fill": "The typed revenue is the total down to this row only.",
    "stray_cent": "The typed revenue is one cent away from the old formulas' total.",
    "swapped_digits": "The typed revenue is the old formulas' total with two neighbouring digits swapped.",
    "wrong_digit": "The typed revenue is the old formulas' total with one digit changed.",
    "shifted_point": "The typed revenue is the old formulas' total with the point in the wrong place.",
    "digit_added_or_lost": "The typed revenue is the old formulas' total with one digit more or less.",
    "line_left_out": "The typed revenue is short by exactly this line.",
    "line_added_twice": "The typed revenue is over by exactly this line.",
    "copied_figure": "The same revenue is typed in another row of the Summary.",
    "multiple_of_nine": "The typed revenue is off by 9, 18, 27 ... in some decimal place, as swapped digits leave it.",
    "round_amount": "The typed revenue is off by a round amount, such as a lost carry or an adjustment by hand.",
    "mistyped_total": "The typed revenue differs from the old formulas' total in no recognisable way.",
}


def explain_residuals(
    raw: RawTables, summary_rows: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return up to ``top_n`` explanations per unexplained month, ranked by smallest remaining absolute residual.

    ``code`` identifies the affected product or rep, and ``source_row`` the first affected line.
    """
    unexplained = findings_from_raw(raw, summary_rows).filter("status = 'unexplained'")
    reported_exprs = (
        "revenue_cell IS NULL AS matches",
        "revenue_cell.reported_num AS reported",
    )
    months = materialize(
        unexplained.selectExpr(*BOOK_MONTH_KEY, "unexplained", *reported_exprs)
    )
    lines = materialize(_lines_with_all_prices(raw, months))
    totals = lines.groupBy(*BOOK_MONTH_KEY).agg(
        money_or_zero(F.sum("revenue")).alias("total"), count("*").alias("lines")
    )
    difference = to_money(col("total") - to_money(col("reported"))).alias("amount")
    compared = months.join(totals, list(BOOK_MONTH_KEY)).select(
        *BOOK_MONTH_KEY, "reported", "total", "lines", difference
    )
    mismatches = materialize(compared.filter("amount != 0"))
    candidates = _union(
        find_fill_cutoffs(lines, mismatches).selectExpr(
            *BOOK_MONTH_KEY,
            "'short_fill' AS kind",
            "missed_revenue AS amount",
            "last_filled_row AS source_row",
        ),
        _find_single_line_matches(lines, mismatches),
        _classify_typos(mismatches, summary_rows),
    )
    no_gap = months.filter("reported IS NULL").selectExpr(
        *BOOK_MONTH_KEY,
        "if(matches, 'already_corrected', 'revenue_not_a_number') AS kind",
        "unexplained AS amount",
    )
    return _select_top_explanations(
        _union(
            _measure_residual_components(lines),
            no_gap,
            candidates.withColumn("is_guess", lit(True)),
        ),
        months,
        top_n,
    )


def _lines_with_all_prices(raw: RawTables, months: DataFrame) -> DataFrame:
    """Return the lines in ``months`` with legacy formula ``revenue``, the other two prices and ``fact_rows``."""
    priced = priced_lines(
        materialize(only(raw.lines, months.select(*BOOK_MONTH_KEY))), raw.prices
    )
    return count_fact_rows(priced, raw.reps).selectExpr(
        *BOOK_MONTH_KEY,
        "source_row",
        "product_code",
        "rep_code",
        "qty",
        "is_repeat_paste",
        "unit_price",
        "legacy_price",
        "fact_rows",
        "qty * first_row_price AS revenue",
    )


def _measure_residual_components(lines: DataFrame) -> DataFrame:
    """Compute the residual components that derive from the lines and lookup tables, per product or rep."""
    deduplicated_qty = "if(is_repeat_paste, 0, qty)"
    components = {
        "lookup_order": (
            "product_code",
            "qty * coalesce(legacy_price, 0) - coalesce(revenue, 0)",
        ),
        "unpriced_lines": (
            "product_code",
            f"if(unit_price IS NULL, -legacy_price * {deduplicated_qty}, 0)",
        ),
        "blank_first_price": (
            "product_code",
            f"if(legacy_price IS NULL, fact_rows * {deduplicated_qty} * unit_price, 0)",
        ),
        "doubled_rep": (
            "rep_code",
            f"if(unit_price IS NULL, 0, (fact_rows - 1) * {deduplicated_qty} * legacy_price)",
        ),
    }
    stack_args = ", ".join(
        f"'{kind}', {code}, CAST({amount} AS {MONEY_TYPE})"
        for kind, (code, amount) in components.items()
    )
    return (
        lines.selectExpr(
            *BOOK_MONTH_KEY,
            "source_row",
            f"stack({len(components)}, {stack_args}) AS (kind, code, amount)",
        )
        .filter("amount != 0")
        .groupBy(*BOOK_MONTH_KEY, "kind", "code")
        .agg(
            to_money(F.sum("amount")).alias("amount"),
            F.min("source_row").alias("source_row"),
        )
        .filter("amount != 0")
    )


def _find_single_line_matches(lines: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Find lines whose revenue equals the month's revenue difference in absolute value."""
    return lookup(
        lines, mismatches, BOOK_MONTH_KEY, "inner", where="abs(revenue) = abs(amount)"
    ).selectExpr(
        *BOOK_MONTH_KEY,
        "if(revenue = amount, 'line_left_out', 'line_added_twice') AS kind",
        "amount",
        "source_row",
    )


def _classify_typos(mismatches: DataFrame, summary_rows: DataFrame) -> DataFrame:
    """Classify each mismatch by comparing the digits of the reported revenue and the legacy formula total."""
    revenue_counts = (
        reported_revenues(summary_rows)
        .groupBy("book_id", "reported")
        .agg(count("*").alias("times_typed"))
    )
    kind_expr = """CASE
        WHEN abs(amount) = 0.01 THEN 'stray_cent'
        WHEN exists(sequence(1, length(meant) - 1),
                    i -> typed = overlay(meant PLACING reverse(substring(meant, i, 2)) FROM i)) THEN 'swapped_digits'
        WHEN levenshtein(typed, meant) = 1 AND length(typed) = length(meant) THEN 'wrong_digit'
        WHEN btrim(typed, '0') = btrim(meant, '0') THEN 'shifted_point'
        WHEN levenshtein(typed, meant) = 1 THEN 'digit_added_or_lost'
        WHEN times_typed > 1 THEN 'copied_figure'
        WHEN length(btrim(off, '-0')) <= 2 AND try_cast(btrim(off, '-0') AS int) % 9 = 0 THEN 'multiple_of_nine'
        WHEN length(btrim(off, '-0')) = 1 THEN 'round_amount'
        ELSE 'mistyped_total' END AS kind"""
    amount_columns = {
        "typed": to_money(col("reported")),
        "meant": col("total"),
        "off": col("amount"),
    }
    return (
        mismatches.join(revenue_counts, ["book_id", "reported"])
        .withColumns(
            {
                name: translate(column.cast("string"), ".", "")
                for name, column in amount_columns.items()
            }
        )
        .selectExpr(*BOOK_MONTH_KEY, kind_expr, "amount")
    )


def _select_top_explanations(
    explanations: DataFrame, months: DataFrame, top_n: int
) -> DataFrame:
    kind_rank = array_position(lit(list(HINTS)), col("kind")).cast("int")
    month_window = Window.partitionBy(*BOOK_MONTH_KEY)
    return (
        lookup(explanations, months, BOOK_MONTH_KEY, "inner")
        .withColumn("left_over", to_money(col("unexplained") - col("amount")))
        .withColumn(
            "place",
            row_number().over(
                month_window.orderBy(
                    F.abs("left_over"), kind_rank, "source_row", "code"
                )
            ),
        )
        .filter(col("place") <= top_n)
        # Keep the generic mistyped_total fallback only when there is no more specific candidate.
        .withColumn("guesses", count("is_guess").over(month_window))
        .filter("kind != 'mistyped_total' OR guesses = 1")
        .withColumn("place", row_number().over(month_window.orderBy("place")))
        .withColumn("hint", element_at(lit(list(HINTS.values())), kind_rank))
        .select(
            *BOOK_MONTH_KEY,
            "unexplained",
            "place",
            "kind",
            "source_row",
            "code",
            "amount",
            "left_over",
            "hint",
        )
    )


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
