"""Atomic multi-table commits for a directory of Parquet tables.

Plain Parquet has no transactions, and an interrupted in-place overwrite leaves tables incomplete. Every write
therefore goes to a new directory, and a release commits by creating a numbered manifest of the active directories:

    <root>/<table>/<id>/part-*.parquet
    <root>/<table>/<id>/month=2024-03/part-*.parquet
    <root>/_releases/000000/000000007.json

Readers use the highest-numbered manifest. Files are never overwritten or deleted. Only one job may write at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from depotbooks.operators.joins import lookup
from depotbooks.session import run_concurrently
from depotbooks.sinks.partitions import (
    BOOK_BUCKET,
    PARTITIONED_BY,
    Reach,
    write_partitioned,
)
from depotbooks.sinks.scratch import materialize
from depotbooks.sources.storage import SharedPath

# Tiered compaction factor: this many incremental writes are compacted into one, and likewise at each higher tier.
# Directory count and write amplification then grow only logarithmically with the number of writes.
FOLD_AT = 8

_RELEASES = "_releases"


class UnmanagedFolderError(Exception):
    """Raised when the output directory has contents that this job did not create."""


class Snapshot:
    """A read-only view of the tables and report directories in one release."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self._root = root
        self._contents = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._contents["tables"]

    def progress(self, step: str) -> Any:
        """Return the last recorded progress for ``step``, such as a streaming batch ID."""
        return self._contents["progress"].get(step)

    def note_on(self, name: str) -> Any:
        """Return the latest note recorded for a table since its last full write."""
        return self._table(name).get("note")

    def folder(self, name: str) -> str:
        """Return the data directory of a report, or of a table produced by a single full write."""
        return self._paths(name, "parts")[0]

    def folders(self) -> list[str]:
        """Return all active directories. Others under the root belong to earlier releases or interrupted runs."""
        tables = self._contents["tables"]
        return [
            path
            for name in tables
            for kind in ("parts", "patches")
            for path in self._paths(name, kind)
        ]

    def read(self, name: str, reach: Reach | None = None) -> DataFrame:
        """Merge on read: return each key's rows from the latest patch containing it, falling back to the base rows.

        If ``reach`` is given, read all rows for its keys and prune as many others as the file layout allows.
        """
        base_df = self._scan(name, "parts", self._paths(name, "parts"), reach)
        if not self._paths(name, "patches"):
            return base_df
        patches_df = self._scan(name, "patches", self._paths(name, "patches"), reach)
        versions_df = base_df.withColumn("_patch", lit(0)).unionByName(
            _drop_markers(patches_df)
        )
        return _drop_superseded(versions_df, patches_df, self._table(name)["key"]).drop(
            "_patch"
        )

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"No table {name} has been published in {self._root}")
        return self._contents["tables"][name]

    def _paths(self, name: str, kind: str) -> list[str]:
        return [f"{self._root}/{name}/{subdir}" for subdir in self._table(name)[kind]]

    def _scan(
        self, name: str, kind: str, paths: Sequence[str], reach: Reach | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        partition_col = self._table(name).get("by")
        if kind == "patches":
            schema.add("_patch", "integer").add("_is_marker", "boolean")
        columns = [f"`{column}`" for column in schema.names]
        reader = self.spark.read.schema(
            schema.add(partition_col, "integer")
            if partition_col == BOOK_BUCKET
            else schema
        )
        # Partition discovery works on one root path at a time, while unpartitioned directories can share a scan.
        dfs = map(reader.parquet, paths) if partition_col else [reader.parquet(*paths)]
        return reduce(
            DataFrame.union,
            (
                (reach.narrow(df, partition_col) if reach else df).select(columns)
                for df in dfs
            ),
        )


class Release(Snapshot):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until it is published."""

    def note_progress(self, step: str, value: Any) -> None:
        self._contents["progress"][step] = value

    def note(self, name: str, value: Any) -> None:
        self._table(name)["note"] = value

    def new_folder(self, name: str, keep_earlier: bool = False) -> str:
        """Allocate a directory for files that replace those of ``name``, or add to them if ``keep_earlier`` is set."""
        if not (keep_earlier and name in self):
            self._start_over(name)
        return self._add_folder(name, "parts")

    def write(
        self, name: str, rows: DataFrame, in_place_by: str | None = None
    ) -> DataFrame:
        """Create or replace a whole table, and read it back.

        If ``in_place_by`` is given, this and later incremental writes partition by that column without rebalancing.
        This avoids a full shuffle, at the cost of one file per task and partition.
        """
        partition_col = in_place_by or PARTITIONED_BY.get(name)
        self._start_over(
            name,
            schema=rows.schema.jsonValue(),
            by=partition_col,
            in_place=bool(in_place_by),
        )
        return self._store(name, "parts", rows)

    def write_flat(self, name: str, rows: DataFrame) -> DataFrame:
        """Like ``write``, but this and later incremental writes are unpartitioned, avoiding any shuffle or sort."""
        self._start_over(name, schema=rows.schema.jsonValue())
        return self._store(name, "parts", rows)

    def write_unflagged(
        self, name: str, rows: DataFrame, flag_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Write and read back all ``rows``. The table is unpartitioned and has ``columns`` where ``flag_col`` is false.

        Flagged rows go to a sibling directory, so a step that needs both sets does not have to materialize a copy.
        """
        self._start_over(name, schema=rows.select(*columns).schema.jsonValue())
        output_dir = self._add_folder(name, "parts")
        rows.write.partitionBy(flag_col).parquet(output_dir, compression="zstd")
        self._table(name)["parts"][-1] += f"/{flag_col}=false"
        SharedPath(self.spark, self.folder(name)).make_folder()
        return self.spark.read.schema(rows.schema).parquet(output_dir)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )

    def withdraw(self, *names: str) -> None:
        """Remove tables from this release, if present, without deleting their files."""
        for name in names:
            self._contents["tables"].pop(name, None)

    def append(
        self, name: str, rows: DataFrame, in_place_by: str | None = None
    ) -> DataFrame:
        """Add rows to an append-only table, and read those rows back."""
        return (
            self._add(name, "parts", rows)
            if name in self
            else self.write(name, rows, in_place_by)
        )

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key``, and read the new rows back.

        Only the new rows are written, as a patch, so the cost scales with the change rather than the table size.
        """
        return self._patch(name, rows.withColumn("_is_marker", lit(False)), list(key))

    def replace(self, name: str, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Like ``upsert`` keyed on the columns of ``keys_df``, but also delete any of its keys with no new rows."""
        tombstones_df = keys_df.withColumn("_is_marker", lit(True))
        patch_df = rows.withColumn("_is_marker", lit(False)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        return self._patch(name, patch_df, keys_df.columns)

    def replace_all(self, keys_df: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, keys_df, df) for name, df in tables.items()),
        )

    def _patch(self, name: str, patch_df: DataFrame, key: list[str]) -> DataFrame:
        if name not in self:
            return self.write(name, _drop_markers(patch_df))
        if self._table(name).setdefault("key", key) != key:
            self.write(name, self.read(name))
            self._table(name)["key"] = key
        versioned_df = patch_df.withColumn(
            "_patch", lit(self._table(name)["added"]["patches"] + 1)
        )
        return _drop_markers(self._add(name, "patches", versioned_df)).drop("_patch")

    def _add(self, name: str, kind: str, rows: DataFrame) -> DataFrame:
        metadata = self._table(name)
        written_df = self._store(name, kind, rows)
        metadata["added"][kind] += 1
        write_count = metadata["added"][kind]
        while write_count % FOLD_AT == 0:
            recent_df = self._scan(name, kind, self._paths(name, kind)[-FOLD_AT:])
            del metadata[kind][-FOLD_AT:]
            compacted_df = (
                _drop_superseded(recent_df, recent_df, metadata["key"])
                if kind == "patches"
                else recent_df
            )
            self._store(name, kind, compacted_df, compact=True)
            write_count //= FOLD_AT
        return written_df

    def _store(
        self, name: str, kind: str, rows: DataFrame, compact: bool = False
    ) -> DataFrame:
        output_dir = self._add_folder(name, kind)
        if partition_col := self._table(name).get("by"):
            write_partitioned(
                rows,
                partition_col,
                output_dir,
                rebalance=compact or not self._table(name).get("in_place"),
            )
        else:
            rows.write.parquet(output_dir)
        return self._scan(name, kind, [output_dir])

    def _start_over(self, name: str, **metadata: Any) -> None:
        self._contents["tables"][name] = {
            "parts": [],
            "patches": [],
            "added": {"parts": 0, "patches": 0},
            **metadata,
        }

    def _add_folder(self, name: str, kind: str) -> str:
        self._table(name)[kind].append(uuid.uuid4().hex)
        return self._paths(name, kind)[-1]


class DraftRelease:
    """A staging release for running a job on a subset of books before merging the results into a real release.

    Tables in ``read_once`` are read only by that merge, so they are not materialized.
    """

    def __init__(self, spark: SparkSession, read_once: Collection[str] = ()):
        self.spark = spark
        self._read_once = read_once
        self.tables: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        return self.tables[name]

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        self.tables[name] = rows if name in self._read_once else materialize(rows)
        return self.tables[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )


class Warehouse:
    """Manages the releases in one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._releases = self.root / _RELEASES

    def claim(self, job: str) -> None:
        """Mark the directory as owned by ``job``. Raise if it is non-empty and lacks that job's marker."""
        owner_marker = self.root / f"_made_by_{job}"
        if not owner_marker.exists() and self.root.names():
            raise UnmanagedFolderError(
                f"{self.root} is not empty and was not made by the {job} job"
            )
        owner_marker.make_folder()

    def current(self) -> Snapshot:
        return Snapshot(self.spark, str(self.root), self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Atomically publish the block's writes unless it raises. Unmodified tables carry over."""
        version, manifest = self._latest()
        yield Release(self.spark, str(self.root), manifest)
        release_id = f"{version + 1:09d}"
        (self._releases / release_id[:-3] / f"{release_id}.json").create_text(
            json.dumps(manifest)
        )

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and manifest. Shards of 1,000 releases keep listing cheap for long streams."""
        for shard_dir in (
            self._releases / name for name in reversed(self._releases.names())
        ):
            if manifest_names := [
                name for name in shard_dir.names() if name.endswith(".json")
            ]:
                return int(manifest_names[-1].removesuffix(".json")), json.loads(
                    (shard_dir / manifest_names[-1]).read_text()
                )
        return 0, {"tables": {}, "progress": {}}


def _drop_superseded(
    versions_df: DataFrame, patches: DataFrame, key: Sequence[str]
) -> DataFrame:
    latest_df = patches.groupBy(*key).agg(F.max("_patch").alias("_latest"))
    return lookup(
        versions_df,
        latest_df,
        key,
        "left_anti",
        where="_patch < _latest",
        match_nulls=True,
    )


def _drop_markers(patch_df: DataFrame) -> DataFrame:
    return patch_df.filter("NOT _is_marker").drop("_is_marker")
