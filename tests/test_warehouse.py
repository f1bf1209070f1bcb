"""Test that warehouse tables are published atomically, by full overwrite or by key."""

from pathlib import Path

import pytest

from depotbooks.sinks import warehouse as warehouse_module
from depotbooks.sinks.partitions import Reach
from depotbooks.sinks.scratch import materialize
from depotbooks.sinks.warehouse import UnmanagedFolderError, Warehouse
from depotbooks.sources.tables import LINES, PRICES
from tests.support import assert_same_rows, corrupt_parquet_files


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


@pytest.fixture
def frame(spark):
    return lambda values: spark.sql(
        f"SELECT string(k), int(v) FROM VALUES {values} AS rows(k, v)"
    )


def test_failed_release_leaves_tables_unchanged(warehouse, frame):
    with warehouse.release() as release:
        release.write_all({"one": frame("('a', 1)"), "two": frame("('b', 2)")})
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        assert_same_rows(release.write("one", frame("('a', 9)")), [("a", 9)])
        raise ZeroDivisionError
    with warehouse.release() as release:
        release.write("two", frame("('b', 3)"))
    assert_same_rows(
        warehouse.read("one").union(warehouse.read("two")), [("a", 1), ("b", 3)]
    )


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.release(), warehouse.release():
        pass


@pytest.mark.parametrize("fold_at", [2, 8])
def test_patches_replace_delete_and_reinsert_keys(
    warehouse, frame, monkeypatch, fold_at
):
    monkeypatch.setattr(warehouse_module, "FOLD_AT", fold_at)
    with warehouse.release() as release:
        release.write(
            "rows", frame("('a', 1), ('a', 2), ('b', 3), ('c', 4), ('d', 5), (NULL, 6)")
        )
        release.replace(
            "rows", frame("('a', 0), ('b', 0), ('c', 0)").select("k"), frame("('a', 7)")
        )
    with warehouse.release() as release:
        release.upsert("rows", frame("('b', 8), (NULL, 9), ('e', 10)"), ["k"])
    assert_same_rows(
        warehouse.read("rows"), [("a", 7), ("b", 8), ("d", 5), (None, 9), ("e", 10)]
    )


def test_upsert_writes_only_upserted_rows(spark, warehouse, frame):
    with warehouse.release() as release:
        release.write("rows", frame("('a', 1), ('b', 2), ('c', 3)"))
    initial_dirs = warehouse.current().folders()
    with warehouse.release() as release:
        release.upsert("rows", frame("('b', 8)"), ["k"])
    *existing_dirs, patch_dir = warehouse.current().folders()
    assert existing_dirs == initial_dirs
    assert spark.read.parquet(patch_dir).count() == 1


def test_claim_requires_same_owner_or_empty_directory(spark, warehouse, tmp_path):
    warehouse.claim("audit")
    warehouse.claim("audit")
    with pytest.raises(UnmanagedFolderError):
        warehouse.claim("other")
    with pytest.raises(UnmanagedFolderError):
        Warehouse(spark, str(tmp_path)).claim("audit")
    assert [path.name for path in tmp_path.iterdir()] == ["output"]


def test_materialize_writes_to_session_checkpoint_directory(spark):
    materialized_file = materialize(spark.range(3)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(materialized_file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_compaction_bounds_directory_count_across_incremental_writes(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLD_AT", 3)
    for i in range(14):
        with warehouse.release() as release:
            release.append("log", frame(f"('a', {i})"))
            release.upsert("latest", frame(f"('{i % 4}', {i})"), ["k"])
        assert len(warehouse.current().folders()) <= 2 * 5
    assert_same_rows(warehouse.read("log"), [("a", i) for i in range(14)])
    assert_same_rows(
        warehouse.read("latest"), [("2", 10), ("3", 11), ("0", 12), ("1", 13)]
    )


@pytest.mark.parametrize(
    ("table", "is_needed"), [(LINES, "month = '2024-02'"), (PRICES, "book_id = 1")]
)
def test_read_prunes_unneeded_partitions(spark, warehouse, output, table, is_needed):
    def make_sales_df(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS sales(book_id, month, qty)")

    with warehouse.release() as release:
        release.write(
            table,
            make_sales_df("(1, '2024-02', 1), (2, '2024-01', 2), (3, '2024-03', 3)"),
        )
        release.append(table, make_sales_df("(1, '2024-02', 4), (2, '2024-03', 5)"))
        release.upsert(table, make_sales_df("(3, '2024-03', 6)"), ["book_id", "month"])
    assert corrupt_parquet_files(f"{output}/{table}", unless=is_needed) == 4
    pruned_df = warehouse.current().read(
        table, Reach.of(make_sales_df("(1, '2024-02', 0)"))
    )
    assert_same_rows(pruned_df, [(1, "2024-02", 1), (1, "2024-02", 4)])
