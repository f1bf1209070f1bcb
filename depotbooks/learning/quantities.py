"""Outlier detection for quantities that pass validation but are likely data entry errors.

Order sizes vary multiplicatively, so the model is additive in log quantity: the product's mean across all books,
plus a book-specific offset for that product, plus a customer offset. Offsets based on few lines are shrunk
towards zero, and each line is scored against leave-one-out estimates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.joins import lookup
from depotbooks.operators.pricing import PRODUCT_KEY
from depotbooks.operators.repeats import real_lines
from depotbooks.operators.shards import Shards
from depotbooks.sinks.scratch import materialize

# Number of lines at which an observed offset or spread has the same weight as its prior.
PRIOR_LINES = 10
# Prior standard deviation of a product's log quantities.
PRIOR_SPREAD = 0.5
# The spread between products is twice that within a product, so the book mean is weighted as a quarter of a line.
BOOK_PRIOR_LINES = 0.25

# Z-score thresholds: a quantity is flagged beyond OUTLIER_THRESHOLD, or beyond ENTRY_ERROR_THRESHOLD if correcting
# a single entry error brings it within INLIER_THRESHOLD.
OUTLIER_THRESHOLD = 4.0
ENTRY_ERROR_THRESHOLD = 3.0
INLIER_THRESHOLD = 2.5

_LINE_COLUMNS = (
    *BOOK_MONTH_KEY,
    "source",
    "source_row",
    "invoice",
    "customer",
    "product_code",
    "qty",
)
_CUSTOMER_KEY = ("book_id", "customer")
_LOG_QTY_EXPR = "ln(abs(double(qty))) AS size"


def find_quantity_outliers(lines_df: DataFrame) -> DataFrame:
    """Return deduplicated outlier lines with ``usual_qty``, ``score`` and any likely entry error and its correction.

    Every line is scored. Lines for rare or unknown products are compared to the book mean with a wider tolerance.
    Returns are scored by absolute quantity. Zero quantities have no logarithm and are never flagged.
    """
    nonzero_df = materialize(
        real_lines(lines_df).filter("qty != 0").select(*_LINE_COLUMNS)
    )
    # Shard the lines before adding floating-point columns, which compress poorly, then join the estimates to them.
    shards = Shards(nonzero_df)
    expected_df = _add_expected_log_qty(
        shards,
        materialize(
            _aggregate_product_stats(nonzero_df.selectExpr("*", _LOG_QTY_EXPR))
        ),
    )
    customer_stats_df = expected_df.groupBy(*_CUSTOMER_KEY).agg(
        count("*").alias("customer_lines"),
        _deterministic_sum("size - expected").alias("customer_sum"),
    )
    customer_offset = f"coalesce((customer_sum - (size - expected)) / (customer_lines - 1 + {PRIOR_LINES}), 0)"
    candidates_df = (
        shards.lookup(expected_df, customer_stats_df, _CUSTOMER_KEY)
        .withColumn("expected", F.expr(f"expected + {customer_offset}"))
        .withColumn("score", F.expr("(size - expected) / spread"))
        .filter(f"abs(score) >= {ENTRY_ERROR_THRESHOLD}")
        .withColumn("slip", _infer_entry_error())
    )
    return candidates_df.filter(
        f"abs(score) >= {OUTLIER_THRESHOLD} OR slip IS NOT NULL"
    ).selectExpr(
        *_LINE_COLUMNS,
        "round(exp(expected), 1) AS usual_qty",
        "round(score, 2) AS score",
        "slip.name AS likely_slip",
        "slip.meant AS suggested_qty",
    )


def _aggregate_product_stats(log_qty_df: DataFrame) -> DataFrame:
    """Aggregate log quantities per book and product, and join on the product-level and book-level totals."""
    book_product_df = materialize(
        log_qty_df.groupBy(*PRODUCT_KEY).agg(
            count("*").alias("book_lines"),
            _deterministic_sum("size").alias("book_sum"),
            _deterministic_sum("size * size").alias("book_squares"),
        )
    )
    products_df = book_product_df.groupBy("product_code").agg(
        (F.sum("book_lines") - 1).alias("others"),
        _deterministic_sum("book_sum").alias("overall_sum"),
        _deterministic_sum("book_squares").alias("overall_squares"),
    )
    global_mean = book_product_df.agg(
        try_divide(_deterministic_sum("book_sum"), F.sum("book_lines"))
    ).scalar()
    books_df = book_product_df.groupBy("book_id").agg(
        (F.sum("book_lines") - 1 + PRIOR_LINES).alias("all_lines"),
        _deterministic_sum("book_sum").alias("all_sum"),
    )
    books_df = books_df.withColumn(
        "all_sum", col("all_sum") + PRIOR_LINES * global_mean
    )
    return lookup(
        lookup(book_product_df, products_df, ["product_code"]), books_df, ["book_id"]
    ).drop("book_squares")


def _add_expected_log_qty(shards: Shards, product_stats_df: DataFrame) -> DataFrame:
    """Add the log quantity (``size``) and its leave-one-out ``expected`` value and ``spread`` to the sharded lines."""
    log_qty_df = shards.lines.selectExpr("*", _LOG_QTY_EXPR)
    # Lines with a null product code are not treated as one product, so they have no product-level statistics.
    sum_sq_dev = "greatest(overall_squares - size * size - others_sum * others_sum / greatest(others, 1), 0)"
    variance = f"(zeroifnull({sum_sq_dev}) + {PRIOR_LINES * PRIOR_SPREAD**2}) / (greatest(others - 1, 0) + {PRIOR_LINES})"
    book_product_mean = (
        f"(book_sum - size + {PRIOR_LINES} * usual) / (book_lines - 1 + {PRIOR_LINES})"
    )
    return shards.lookup(
        log_qty_df, product_stats_df, PRODUCT_KEY, match_nulls=True
    ).selectExpr(
        *log_qty_df.columns,
        "zeroifnull(overall_sum - size) AS others_sum",
        f"zeroifnull(others) + {BOOK_PRIOR_LINES} AS weight",
        f"(others_sum + {BOOK_PRIOR_LINES} * (all_sum - size) / all_lines) / weight AS usual",
        f"if(product_code IS NULL, usual, {book_product_mean}) AS expected",
        f"sqrt({variance} * (1 + 1 / weight)) AS spread",
    )


def _infer_entry_error() -> Column:
    """Return the entry error whose correction is closest to the expected log quantity, if within INLIER_THRESHOLD."""
    corrections = {
        "doubled_digit": r"try_cast(regexp_replace(string(qty), r'([0-9])\1', '$1') AS int)",
        "elevenfold": "if(qty % 11 = 0, qty div 11, NULL)",
        "extra_zero": "if(qty % 10 = 0, qty div 10, NULL)",
        "two_extra_zeros": "if(qty % 100 = 0, qty div 100, NULL)",
        "missing_zero": "try_multiply(qty, 10)",
    }
    candidates_sql = ", ".join(
        f"struct(abs(ln(abs(double({expr}))) - expected) / spread AS miss, '{name}' AS name, int({expr}) AS meant)"
        for name, expr in corrections.items()
    )
    return F.expr(
        f"array_min(filter(array({candidates_sql}), slip -> slip.miss <= {INLIER_THRESHOLD}))"
    )


def _deterministic_sum(expr: str) -> Column:
    """Sum in fixed point with four decimal places. Unlike a sum of doubles, the result is independent of row order."""
    return F.expr(f"sum(bigint(rint(({expr}) * 1e4))) / 1e4")
