"""Running aggregates over groups that may be too large for one task.

Each group is split into stripes, which are contiguous ranges in sort order. Each row combines the aggregate of the
preceding stripes with the preceding rows of its own stripe, so a window partition holds at most one stripe, or one
aggregate per stripe. The stripe number must be non-decreasing in sort order.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

ROWS_PER_STRIPE = 10_000


def row_stripe(row: str = "source_row") -> Column:
    """Return the stripe number, bucketing consecutive sheet rows into ranges small enough for one task to sort."""
    return expr(f"{row} div {ROWS_PER_STRIPE}")


def is_after_first_stripe() -> Column:
    """Return a filter for rows beyond the first stripe, in a form that allows Parquet predicate pushdown."""
    return col("source_row") >= ROWS_PER_STRIPE


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    stripe: Column,
    order_by: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """For each column in ``aliases``, add its cumulative sum within the group, including the current row."""
    sum_exprs = [
        f"coalesce({column}_before_stripe, 0) + coalesce({column}_in_stripe, 0) + coalesce({column}, 0) AS {alias}"
        for column, alias in aliases.items()
    ]
    return _aggregate_preceding_rows(
        rows, keys, stripe, order_by, aliases, F.sum
    ).selectExpr(*rows.columns, *sum_exprs)


def preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    stripe: Column,
    order_by: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """For each column in ``aliases``, add its maximum over the group's preceding rows (null for the first row)."""
    max_exprs = [
        f"greatest({column}_before_stripe, {column}_in_stripe) AS {alias}"
        for column, alias in aliases.items()
    ]
    return _aggregate_preceding_rows(
        rows, keys, stripe, order_by, aliases, F.max
    ).selectExpr(*rows.columns, *max_exprs)


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    stripe: Column,
    order_by: Sequence[str],
    columns: Iterable[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_stripe_window = (
        Window.partitionBy(*keys).orderBy("stripe").rowsBetween(*preceding_frame)
    )
    stripe_window = (
        Window.partitionBy(*keys, "stripe")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    striped = rows.withColumn("stripe", stripe)
    preceding_stripe_aggs = (
        striped.groupBy(*keys, "stripe")
        .agg(*(agg_func(column).alias(column) for column in columns))
        .select(
            *keys,
            "stripe",
            *(
                agg_func(column)
                .over(cross_stripe_window)
                .alias(f"{column}_before_stripe")
                for column in columns
            ),
        )
    )
    in_stripe_aggs = striped.withColumns(
        {
            f"{column}_in_stripe": agg_func(column).over(stripe_window)
            for column in columns
        }
    )
    return in_stripe_aggs.join(preceding_stripe_aggs, [*keys, "stripe"])
