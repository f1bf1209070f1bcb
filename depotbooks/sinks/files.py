"""Write each row as a separate binary file, since Spark has no built-in sink for this."""

from collections.abc import Callable, Iterator
from operator import itemgetter

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, regexp_replace, struct

from depotbooks.sinks.scratch import materialize
from depotbooks.sources.inbox import INCOMING
from depotbooks.sources.storage import (
    SharedPath,
    write_file_atomically,
    flat_map_with_filesystem,
)

BOOKS_PER_SUBFOLDER = 1000


def book_subfolder() -> Column:
    """Return the book's subfolder, bucketed by ``book_id`` range to limit the number of entries per folder."""
    return expr(
        f"'books-' || book_id div {BOOKS_PER_SUBFOLDER} * {BOOKS_PER_SUBFOLDER}"
    )


def write_files(
    df: DataFrame, folder: str, render: Callable[[dict], bytes] = itemgetter("content")
) -> DataFrame:
    """Write ``render(row)`` on the executors to each row's ``path`` under ``folder``, which must be new or empty.

    Returns the written paths so that callers do not need to list the folder.
    """
    target = SharedPath(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()

    def write_row(filesystem: FileSystem, root: str, row: dict) -> Iterator[dict]:
        write_file_atomically(filesystem, root, row["path"], render(row))
        yield {"path": row["path"]}

    return materialize(flat_map_with_filesystem(df, folder, write_row, "path string"))


def populate_inbox(
    inbox: str,
    workbook_files: DataFrame,
    drop_files: DataFrame | None = None,
    use_first_delivery: bool = False,
) -> None:
    """Write the stored workbooks to an inbox, along with the latest (or optionally first) delivery of their drops."""
    # File names come from the data, so sanitize them to prevent path traversal.
    safe_name = regexp_replace("file_name", r"[/\x00]|\A(?=\.{0,2}\z)", "_")
    files = workbook_files.select(
        concat_ws("/", book_subfolder(), "book_id", safe_name).alias("path"), "content"
    )
    if drop_files is not None:
        selected_deliveries = (
            drop_files.groupBy("book_id", "file_name")
            .agg(
                (F.min if use_first_delivery else F.max)(
                    struct("arrived_at", "file_id")
                )["file_id"].alias("file_id")
            )
            .join(workbook_files, "book_id", "left_semi")
        )
        drops = drop_files.join(selected_deliveries, "file_id", "left_semi")
        files = files.union(
            drops.select(
                concat_ws("/", book_subfolder(), "book_id", lit(INCOMING), safe_name),
                "content",
            )
        )
    write_files(files, inbox)
