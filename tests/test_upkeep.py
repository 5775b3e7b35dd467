"""Tests for raw table compaction and patient data erasure. All records are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from somnolake.cli import main
from somnolake.feeds import ACTIVITY_FEEDS, APPOINTMENTS, FEEDS
from somnolake.functions.dates import REPORTING_DATE
from somnolake.ingestion.compaction import compact_table, get_disk_usage
from somnolake.ingestion.raw_tables import prepare_raw_rows
from somnolake.ingestion.typed_batches import validate_and_write_batches
from somnolake.operators.frames import literal_frame
from somnolake.plain_sql import load_sql
from somnolake.plans.build import build
from somnolake.privacy import erasure
from somnolake.privacy.export import EXPORTS, export_by_clinic
from somnolake.privacy.queries import erase_patients
from somnolake.sources.extracts import EXTRACT_SCHEMAS, read_extract
from somnolake.storage.folders import Folder
from somnolake.storage.tables import Table, list_stale_paths
from tests.support.compare import assert_same_rows
from tests.support.files import extract_of
from tests.support.plans import count_shuffled_rows
from tests.support.small_chain import make_sample_feeds


def test_compaction_meets_target_file_size_and_deletes_small_files(
    spark, sample_dir, folder
):
    df = read_extract(spark, sample_dir, "appointments")
    target_bytes = 200_000
    table = Table(folder, EXTRACT_SCHEMAS["appointments"])
    for bucket in range(2):
        table.append(
            df.filter(F.pmod(F.hash("created_at"), 2) == bucket).repartition(20)
        )

    with patch.object(Folder, "rename_to", side_effect=OSError), pytest.raises(OSError):
        compact_table(table, APPOINTMENTS, target_bytes)
    assert get_disk_usage(folder).files == 40

    compact_table(table, APPOINTMENTS, target_bytes)
    usage = get_disk_usage(folder)
    batches = table.batches()
    assert 1 < usage.files <= 1 + 4 * usage.size / target_bytes
    assert list_stale_paths(folder) == []
    assert_same_rows(table.read(), df)

    compact_table(table, APPOINTMENTS, target_bytes)
    assert table.batches() == batches
    assert table.append(df.limit(1)).count() + df.count() == table.read().count()


def test_interrupted_erasure_completes_on_retry_and_purges_data(
    spark, warehouse, tmp_path
):
    tables = make_sample_feeds()
    tables["billing"] += [
        {"billing_id": "erased_by_visit", "appointment_id": "a4"},
        {
            "billing_id": "of_another_patient",
            "appointment_id": "a4",
            "patient_id": "P1",
        },
        {"billing_id": "of_another_visit", "appointment_id": "a1"},
    ]
    batches = {
        FEEDS[name]: extract_of(spark, name, *rows) for name, rows in tables.items()
    }
    validate_and_write_batches(warehouse, batches)
    export_by_clinic(build(warehouse, REPORTING_DATE), warehouse.root / EXPORTS)
    before = erasure.count_table_rows(warehouse)

    patient_ids_df = literal_frame(
        spark, [("P2",), ("P2",), ("p1",), (None,)], "patient_id string"
    )
    with patch.object(warehouse, "register", side_effect=OSError), pytest.raises(
        OSError
    ):
        erasure.erase(warehouse, patient_ids_df, REPORTING_DATE)
    assert erasure.erase(warehouse, patient_ids_df, REPORTING_DATE) == []

    after = erasure.count_table_rows(warehouse)
    assert {
        name: before[name] - after[name]
        for name in after
        if after[name] != before[name]
    } == {
        "patients": 1,
        "appointments": 2,
        "billing": 1,
        "dim_patients": 1,
        "fct_appointments": 2,
    }
    assert spark.table(warehouse.qualified("stg_patients")).count() == 2
    parquet_dump = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in tmp_path.rglob("*.parquet")
        ]
    )
    assert "'P1'" in parquet_dump
    assert not any(
        f"'{value}'" in parquet_dump for value in ("P2", "a5", "erased_by_visit")
    )


@pytest.mark.usefixtures("plain_shuffles")
def test_erasure_shuffles_retained_rows_only_for_clustering(
    spark, warehouse, monkeypatch
):
    for feed in ACTIVITY_FEEDS:
        records = [{feed.key: f"r{i}", "patient_id": f"P{i}"} for i in range(200)]
        warehouse.append(
            feed.name, prepare_raw_rows(extract_of(spark, feed.name, *records), feed)
        )
    shuffled_counts = {}
    original_rewrite = Table.rewrite

    def count_and_rewrite(table, transform):
        feed = FEEDS[Path(table.root.path).name]
        shuffled_counts[feed.name] = count_shuffled_rows(
            transform(table.read()), "_ingested_at"
        )
        original_rewrite(table, transform)

    monkeypatch.setattr(Table, "rewrite", count_and_rewrite)
    patient_ids_df = spark.range(10).selectExpr("concat('P', id) AS patient_id")
    erasure.erase(warehouse, patient_ids_df, REPORTING_DATE)
    assert shuffled_counts == {
        feed.name: 10 + (190 if feed.cluster_by else 0) for feed in ACTIVITY_FEEDS
    }
    assert {warehouse.read(feed.name).count() for feed in ACTIVITY_FEEDS} == {190}


@pytest.mark.parametrize("name", ["appointments", "fct_appointments"])
def test_ids_are_compressed_on_disk(spark, warehouse, name):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS appointment_id"
    )
    warehouse.replace(
        name, ids_df.unionByName(warehouse.read(name), allowMissingColumns=True)
    )
    assert get_disk_usage(warehouse.table(name).location()).size < 0.8 * 32 * 20_000


def test_erasure_fails_if_stale_versions_from_other_runs_remain(
    spark, warehouse, tmp_path, capsys
):
    stale_dir = Path(tmp_path, "warehouse/raw/patients/version-00000001")
    extract_of(spark, "patients", {"patient_id": "P1"}).write.parquet(
        f"{stale_dir}/batch-00000001"
    )
    (tmp_path / "ids.txt").write_text("P1\n")
    args = [warehouse.root.path, str(tmp_path / "ids.txt"), "--name", warehouse.name]
    assert main(["erase", *args]) == 1
    assert stale_dir.exists() and str(stale_dir) in capsys.readouterr().out
    assert warehouse.read("patients").isEmpty()


def test_erasing_inactive_patients_matches_sql_delete(spark, data_dir, database):
    tables = erasure.ERASED_TABLES

    def get_row_counts():
        sources = (name if name in FEEDS else f"({load_sql(name)})" for name in tables)
        return [
            database.sql(f"SELECT count(*) FROM {source}").fetchall()[0][0]
            for source in sources
        ]

    before = get_row_counts()
    database.execute("""CREATE TABLE listed AS SELECT patient_id FROM patients
           GROUP BY ALL HAVING bool_and(is_active IS FALSE);
           CREATE TABLE visits AS SELECT appointment_id FROM appointments
           JOIN listed USING (patient_id)""")
    for table in ("clinician_notes", "billing"):
        database.execute(
            f"DELETE FROM {table} WHERE patient_id IS NULL AND appointment_id IN (FROM visits)"
        )
    for feed in ACTIVITY_FEEDS:
        database.execute(f"DELETE FROM {feed.name} WHERE patient_id IN (FROM listed)")
    expected = zip(tables, before, get_row_counts(), strict=True)
    assert_same_rows(erase_patients(spark, data_dir), expected)
