"""Writes are atomic, and scratch space is on storage shared by all executors."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from somnolake.operators.frames import literal_frame
from somnolake.storage.folders import scratch_folder, shared_folder
from somnolake.storage.tables import (
    MAX_LOG_BATCHES,
    KeyedTable,
    LogTable,
    Table,
    list_stale_paths,
)
from somnolake.warehouse import LAYERS, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan


@pytest.fixture
def table(folder):
    return Table(folder, "id bigint")


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_append_adds_rows_and_replace_overwrites(spark, table):
    assert ids(table) == []
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert ids(table) == [5, 6]
    assert_same_rows(snapshot_df, [(0,), (0,), (1,)])


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(3))
    failing_df = spark.range(100).filter(
        F.isnull(F.assert_true(F.col("id") < 99, "disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df)
    assert ids(table) == [0, 1, 2]
    assert table.root.names("version") == ["version-00000000"]


def test_labelled_append_is_idempotent_across_compaction(spark, table):
    for label in ("batch1", "batch1", "batch11"):
        table.append(spark.range(1), label)
    table.compact(lambda df: df)
    table.append(spark.range(1), "batch11")
    assert ids(table) == [0, 0]
    assert len(table.batches()) == 1


def test_upsert_replaces_all_rows_per_key_and_auto_compacts(spark, folder):
    table = KeyedTable(folder, "k string, value int", ["k"], max_batches=3)
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3)],
        [(None, 4), ("a", 4), ("a", 4)],
        [("c", 5)],
        [("b", 6)],
    ]
    expected = []
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(literal_frame(spark, rows, table.schema), f"batch{batch_id}")
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(table.read(), expected)
    assert len(table.batches()) == 2


def test_small_key_lookup_uses_predicate_pushdown(spark, folder):
    table = KeyedTable(folder, "k string", ["k"])
    table.upsert(spark.range(100).selectExpr("string(id) AS k"))
    few_keys_df = table.rows_for(
        literal_frame(spark, [("7",), ("absent",)], "k string")
    )
    assert "In(k, [7,absent])" in get_physical_plan(few_keys_df)
    assert few_keys_df.collect() == [("7",)]

    # Hundreds of keys must compile to one hash set lookup (INSET), not one comparison per key per row.
    many_keys_df = table.rows_for(spark.range(50, 900).selectExpr("string(id) AS k"))
    assert "INSET" in get_physical_plan(
        many_keys_df
    ) and " OR " not in get_physical_plan(many_keys_df)
    assert many_keys_df.count() == 50


def test_log_table_batch_count_stays_bounded(spark, folder):
    log = LogTable(folder, "id bigint")
    for batch_id in range(50):
        log.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"stream.{batch_id}"
        )
    assert len(log.batches()) <= MAX_LOG_BATCHES
    assert ids(log) == list(range(50))


def test_old_versions_are_removed_only_by_the_process_that_wrote_them(spark, table):
    other_process_version = table.root / "version-00000001"
    spark.range(1).write.parquet((other_process_version / "batch-00000001").path)
    for _ in range(5):
        table.replace(spark.range(1))
    assert [path[-1] for path in list_stale_paths(table.root)] == ["1", "4", "5"]


def test_work_folder_cleanup_preserves_sibling_folders(folder):
    (folder / "kept").create()
    with folder.work_folder() as work_dir:
        Path(work_dir.path, "part").touch()
    assert folder.names() == ["kept"]


def test_rename_fails_if_destination_exists(folder):
    with pytest.raises(OSError, match="another job"):
        (folder / "new").create().rename_to((folder / "taken").create())


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_warehouse_create_preserves_existing_rows(spark, warehouse):
    warehouse.create()
    raw_tables = spark.catalog.listTables(f"{warehouse.name}_raw")
    assert {table.name for table in raw_tables if not table.isTemporary} == set(
        LAYERS["raw"]
    )

    row = ("C1", "North", None, None, None, None, None)
    warehouse.replace(
        "clinics", literal_frame(spark, [row], warehouse.table("clinics").schema)
    )
    assert_same_rows(spark.table(warehouse.create().qualified("clinics")), [row])


def test_external_tables_are_read_only(spark, odd_dir):
    warehouse = Warehouse.over_extracts(spark, odd_dir)
    with pytest.raises(ValueError, match="external"):
        warehouse.replace("clinics", warehouse.read("clinics"))


def test_warehouse_name_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, str(tmp_path), "a; DROP SCHEMA b")
