"""Deterministic sampling of lines for manual audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, row_number

from depotbooks.layout import BOOK_MONTH_KEY
from depotbooks.operators.pricing import price_as_of
from depotbooks.operators.repeats import (
    flag_duplicates_in_shards,
    drop_flagged_duplicates,
)
from depotbooks.operators.shards import STRIPE_KEY, Shards


def audit_sample(
    lines: DataFrame, prices: DataFrame, sample_size: int = 5
) -> DataFrame:
    """Sample up to ``sample_size`` deduplicated lines per month, with their prices and the population size.

    Taking the smallest fingerprints gives a pseudorandom sample that is the same on every run. Each stripe is
    counted and limited to ``sample_size`` lines locally, so a large month is never shuffled to a single task.
    """

    def sample_per_group(
        rows: DataFrame, keys: Sequence[str], population: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy("line_key")
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = rows.withColumns(
            {
                "draw": row_number().over(rank_window),
                "population": population.over(unbounded_window),
            }
        )
        return ranked.filter(col("draw") <= sample_size)

    stripe_samples = sample_per_group(
        drop_flagged_duplicates(flag_duplicates_in_shards(Shards(lines))),
        STRIPE_KEY,
        count("*"),
    )
    month_samples = sample_per_group(
        stripe_samples, BOOK_MONTH_KEY, expr("sum(if(draw = 1, population, 0))")
    )
    return price_as_of(month_samples, prices).select(
        *BOOK_MONTH_KEY,
        "draw",
        "population",
        "line_key",
        "source",
        "source_row",
        "invoice",
        "product_code",
        "qty",
        "unit_price",
    )
