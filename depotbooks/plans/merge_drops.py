"""Incrementally merge delivered files into the loaded lines, overwriting only the months they cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from depotbooks.layout import BOOK_MONTH_KEY, LINE_COLUMNS
from depotbooks.operators import deliveries, validation
from depotbooks.operators.joins import only
from depotbooks.session import run_concurrently
from depotbooks.sinks.partitions import Reach
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import Release, Warehouse
from depotbooks.sources import drops
from depotbooks.sources.tables import LINES, read_table

# The ledger tracks which deliveries a job has processed, so each job with a ledger needs its own output folder.
LEDGER = "drop_ledger"
REJECTED_DROPS = "refused_drops"
LOADED_MONTHS = "loaded_months"


def merge_drops(
    spark: SparkSession, source: str, files: DataFrame, output: str
) -> DataFrame:
    """Merge ``files`` into the lines in ``output``, initialized from ``source``, and return all lines.

    A new month is inserted, a corrected file overwrites its month, and a second source for a month is rejected.
    The merge is idempotent, so an interrupted run is safe to retry.
    """
    warehouse = Warehouse(spark, output)
    warehouse.claim("merge_drops")
    with warehouse.release() as release:
        if LOADED_MONTHS not in release:
            release.write_all(build_initial_tables(read_table(spark, source, LINES)))
        merge_deliveries(release, files, Reach.of(files))
    return warehouse.read(LINES)


def build_initial_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Return the initial lines and the months they cover. ``file_id`` is null, as no delivery supplied them."""
    initial_lines = lines.select(
        *LINE_COLUMNS, lit(None).cast("bigint").alias("file_id")
    )
    return {LINES: initial_lines, LOADED_MONTHS: deliveries.get_loaded_months(lines)}


def validate_drops(files: DataFrame) -> DataFrame:
    return validation.validate_rows(drops.as_exports(files))


def upsert_ledger(
    release: Release, validation_results: DataFrame, partitions: Reach
) -> DataFrame:
    """Upsert the ledger and return the entries that are new or whose outcome was changed by a new delivery."""
    incoming = materialize(
        deliveries.with_load_status(
            validation_results, release.read(LOADED_MONTHS, partitions)
        )
    )
    entries = incoming.withColumn("former", lit(""))
    if LEDGER in release:
        ledger = release.read(LEDGER, partitions).withColumnRenamed("outcome", "former")
        existing = only(ledger, incoming.select(*deliveries.DROP_FILE_KEY))
        # Deduplicate replayed deliveries against their existing entries so that they are not treated as new.
        entries = (
            entries.unionByName(existing)
            .groupBy(*incoming.columns)
            .agg(F.max("former").alias("former"))
        )
    changed = (
        deliveries.with_outcomes(entries).filter("outcome != former").drop("former")
    )
    return release.upsert(LEDGER, changed, ["file_id"])


def merge_deliveries(
    release: Release, files: DataFrame, partitions: Reach
) -> tuple[DataFrame, DataFrame]:
    """Validate each file as a unit, quarantine the rejected files and merge the rest.

    Returns the keys of the overwritten book months and their new lines.
    """
    validated = validation.materialize_validated(validate_drops(files))
    entries = upsert_ledger(
        release, validation.summarize_drop_validation(validated), partitions
    )
    accepted = entries.filter(deliveries.SUPPLIES_MONTH)
    rejected = entries.filter(deliveries.IS_REJECTED)
    months = accepted.select(*BOOK_MONTH_KEY)
    lines = only(validation.valid_rows(validated), accepted.select("file_id"))
    reasons = rejected.selectExpr(
        "file_id", "outcome AS reason", "first_bad_row", "first_reason"
    )
    merged, _ = run_concurrently(
        release.spark,
        lambda: release.replace(LINES, months, lines.select(*LINE_COLUMNS, "file_id")),
        lambda: release.append(REJECTED_DROPS, reasons.join(files, "file_id")),
    )
    return months, merged
