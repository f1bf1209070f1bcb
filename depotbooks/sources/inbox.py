"""Lists and reads the inbox: one directory per book, with its workbook and, under ``incoming``, its monthly drops.

    <inbox>/<book id>/<any name>.xlsx
    <inbox>/<book id>/incoming/<YYYY-MM>.csv
    <inbox>/<any other name>/<book id>/...

Large inboxes should group books into shard directories, as in the last line, which are listed in parallel. Tasks
list and read the directories directly because Spark's file sources skip zero-byte files and names that start with
an underscore, and an empty drop must cause its book to be rejected rather than be silently ignored.
"""

import posixpath
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from depotbooks.session import spread
from depotbooks.sinks.scratch import materialize
from depotbooks.sources.storage import (
    SharedPath,
    flat_map_with_filesystem,
    with_content,
)

INCOMING = "incoming"

_BOOK_ID = re.compile(r"-?[0-9]{1,19}")

# Lock files and hidden files that spreadsheet applications and file browsers create next to a workbook.
_IGNORED_PREFIXES = ("~$", ".")

_LISTING_SCHEMA = "book_id bigint, is_drop boolean, file_name string, path string, size bigint, modified bigint"


class Inbox(NamedTuple):
    """A point-in-time listing of an inbox. Only file names, sizes and modification times are stored."""

    folder: str
    listing: DataFrame

    def files(self) -> DataFrame:
        return self.listing.filter("book_id IS NOT NULL")

    def misnamed_folders(self) -> DataFrame:
        """Return the ``path`` of each directory that contains files or is in a shard, but is not named by a book ID."""
        return self.listing.filter("book_id IS NULL").select("path")

    def workbooks(self) -> DataFrame:
        return self.read(self.files().filter("NOT is_drop")).select(
            "book_id", "file_name", "content"
        )

    def drops(self) -> DataFrame:
        file_id = xxhash64("book_id", "file_name").alias("file_id")
        return self.read(self.files().filter("is_drop")).select(
            "book_id", "file_name", "content", file_id
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add ``content`` to listing rows, reading each file in the task that will process it."""
        return with_content(spread(files_df, "path"), self.folder)


def list_inbox(spark: SparkSession, inbox_dir: str, with_drops: bool = True) -> Inbox:
    inbox_uri = str(SharedPath(spark, inbox_dir))
    top_dirs_df = flat_map_with_filesystem(
        spark.range(1, numPartitions=1), inbox_uri, _list_top_folders, "path string"
    )
    book_dirs_df = flat_map_with_filesystem(
        spread(top_dirs_df, "path"), inbox_uri, _list_book_folders, "path string"
    )
    listing_df = flat_map_with_filesystem(
        spread(book_dirs_df, "path"),
        inbox_uri,
        partial(_list_book_files, with_drops),
        _LISTING_SCHEMA,
    )
    return Inbox(inbox_uri, materialize(listing_df))


def _parse_book_id(path: str) -> int | None:
    name = posixpath.basename(path)
    return (
        int(name)
        if _BOOK_ID.fullmatch(name) and -(2**63) <= int(name) < 2**63
        else None
    )


def _list_top_folders(fs: FileSystem, root: str, _: dict) -> Iterator[dict]:
    return (
        {"path": entry.base_name}
        for entry in fs.get_file_info(FileSelector(root))
        if not entry.is_file
    )


def _list_book_folders(fs: FileSystem, root: str, dir_row: dict) -> Iterator[dict]:
    """Yield a shard's subdirectories, and the directory itself if it has a book ID, files or an ``incoming`` entry."""
    is_book_dir = _parse_book_id(dir_row["path"]) is not None
    entries = (
        []
        if is_book_dir
        else fs.get_file_info(FileSelector(f"{root}/{dir_row['path']}"))
    )
    entries = [
        entry for entry in entries if not entry.base_name.startswith(_IGNORED_PREFIXES)
    ]
    subdirs = [
        entry for entry in entries if not entry.is_file and entry.base_name != INCOMING
    ]
    if is_book_dir or len(subdirs) < len(entries):
        yield dir_row
    yield from ({"path": f"{dir_row['path']}/{entry.base_name}"} for entry in subdirs)


def _list_book_files(
    with_drops: bool, fs: FileSystem, root: str, dir_row: dict
) -> Iterator[dict]:
    if (book_id := _parse_book_id(dir_row["path"])) is None:
        yield dir_row
        return
    for is_drop in (False, True) if with_drops else (False,):
        path = f"{dir_row['path']}/{INCOMING}" if is_drop else dir_row["path"]
        entries = fs.get_file_info(FileSelector(f"{root}/{path}", allow_not_found=True))
        files = [entry for entry in entries if entry.is_file]
        max_priority = max(map(_workbook_priority, files), default=None)
        for entry in files:
            if is_drop or _workbook_priority(entry) == max_priority:
                name = entry.base_name
                metadata = {
                    "path": f"{path}/{name}",
                    "size": entry.size,
                    "modified": entry.mtime_ns,
                }
                yield {
                    "book_id": book_id,
                    "is_drop": is_drop,
                    "file_name": name,
                    **metadata,
                }


def _workbook_priority(entry: FileInfo) -> tuple[bool, bool]:
    """Rank workbook candidates: .xlsx files first, then files of any other name, then lock and hidden files."""
    return not entry.base_name.startswith(
        _IGNORED_PREFIXES
    ), entry.base_name.lower().endswith(".xlsx")
