"""Maintains the effective-dated price dimension from a stream of edits, including backdated ones."""

from pyspark.sql import DataFrame

from depotbooks.operators.joins import only
from depotbooks.operators.pricing import price_windows, stage_prices
from depotbooks.plans.price_edits import (
    apply_edits,
    get_or_init_prices,
    consume_edited_products,
)
from depotbooks.sinks.partitions import Reach
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import Release, Warehouse
from depotbooks.sources.tables import PRICES
from depotbooks.streaming.batches import apply_batches

PRICE_WINDOWS = "price_windows"


def maintain_price_windows(
    edits: DataFrame, prices: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Apply the ``edits`` stream to the prices in ``output``, seeded from ``prices``, and return the price windows.

    An edit also shifts the boundaries of the windows adjacent to the row's old and new positions, so the full
    history of each affected product is recomputed.
    """
    warehouse = Warehouse(edits.sparkSession, output)
    if PRICE_WINDOWS not in warehouse.current():
        with warehouse.release() as release:
            release.write(
                PRICE_WINDOWS, price_windows(get_or_init_prices(release, prices))
            )

    def update_windows(release: Release, batch: DataFrame) -> None:
        apply_edits(release, batch)
        edited_products = consume_edited_products(release, PRICE_WINDOWS)
        candidate_prices = stage_prices(release.read(PRICES, Reach.of(edited_products)))
        affected_prices = materialize(
            only(candidate_prices, edited_products, match_nulls=True)
        )
        release.replace(PRICE_WINDOWS, edited_products, price_windows(affected_prices))

    apply_batches(edits, warehouse, "price_windows", update_windows, every)
    return warehouse.read(PRICE_WINDOWS)
