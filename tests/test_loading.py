"""Test individual loading rules and recovery from interrupted loads. Records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from somnolake.feeds import APPOINTMENTS, CLINICS, PATIENTS
from somnolake.ingestion import audit
from somnolake.ingestion.backfill import backfill
from somnolake.ingestion.compaction import compact
from somnolake.ingestion.loader import load, load_activity, load_lists
from somnolake.ingestion.raw_tables import get_high_watermark
from somnolake.ingestion.typed_batches import validate_and_write_batches
from somnolake.warehouse import AUDIT_TABLE
from tests.support.files import (
    make_csv_file,
    extract_of,
    make_json_file,
    make_landing_df,
)

MALFORMED_CSV = b'"cut short'


def patients(day, **update_hours):
    """Build a landing file from patient IDs and their updated_at hours (None if unknown)."""
    rows = [
        (patient_id, hour and datetime(2024, 1, 1, hour))
        for patient_id, hour in update_hours.items()
    ]
    return "patients", day, make_csv_file(["patient_id", "updated_at"], *rows)


def clinics(day, *ids):
    return (
        "clinics",
        day,
        make_csv_file(
            ["clinic_id", "clinic_name"], *([clinic_id, clinic_id] for clinic_id in ids)
        ),
    )


def clinicians(day, *ids):
    return (
        "clinicians",
        day,
        make_csv_file(["clinician_id"], *([clinician_id] for clinician_id in ids)),
    )


def stored(warehouse, table):
    """Return the sorted IDs in a raw table, reading it by name through the catalog."""
    return sorted(
        row[0] for row in warehouse.spark.table(warehouse.qualified(table)).collect()
    )


def get_file_outcomes(audit_df):
    return {row.file_id: (row.outcome, row.rows_ingested) for row in audit_df.collect()}


@pytest.mark.parametrize("one_by_one", [False, True])
def test_appends_only_records_after_high_watermark(spark, warehouse, one_by_one):
    files = [
        patients(1, first=5, undated=None),
        patients(2, older=4, equal=5, newer=7, unknown=None),
        patients(2, same_delivery=6),
        patients(3, first=8, late=7),
    ]
    for file_count in (1, 3, 4) if one_by_one else (4,):
        load(warehouse, make_landing_df(spark, *files[:file_count]), [PATIENTS])

    assert stored(warehouse, "patients") == [
        "first",
        "first",
        "newer",
        "same_delivery",
        "undated",
    ]
    audit_rows = warehouse.read(AUDIT_TABLE).orderBy("file_id").collect()
    assert [row.rows_ingested for row in audit_rows] == [2, 1, 1, 1]
    assert len({row.log_id for row in audit_rows}) == 4
    assert all(row.ingested_at for row in audit_rows)
    assert load(warehouse, make_landing_df(spark, *files), [PATIENTS]).isEmpty()


def test_invalid_file_loads_no_rows_and_does_not_advance_watermark(spark, warehouse):
    invalid_file = patients(1, fine=23, **{"x" * 37: 23})
    landing_df = make_landing_df(
        spark, invalid_file, patients(1, a=1), patients(2, b=2)
    )
    audit_df = load(warehouse, landing_df, [PATIENTS])
    assert stored(warehouse, "patients") == ["a", "b"]
    assert get_file_outcomes(audit_df) == {
        1: ("invalid", 0),
        2: ("loaded", 1),
        3: ("loaded", 1),
    }


def test_long_error_message_is_truncated(spark, warehouse):
    landing_df = make_landing_df(
        spark, ("patients", 1, make_csv_file(["patient_id", "x" * 3000]))
    )
    assert len(load(warehouse, landing_df, [PATIENTS]).first().error_message) == 2000


def test_empty_and_invalid_deliveries_preserve_reference_data(spark, warehouse):
    files = [clinics(1, "old"), clinicians(1, "D1"), clinics(2, "C1"), clinics(2, "C2")]
    load_lists(warehouse, make_landing_df(spark, *files))
    files += [
        clinics(3),
        clinics(4, "C3"),
        ("clinics", 4, MALFORMED_CSV),
        clinicians(4, "D2"),
    ]
    audit_df = load_lists(warehouse, make_landing_df(spark, *files))

    assert stored(warehouse, "clinics") == ["C1", "C2"]
    assert stored(warehouse, "clinicians") == ["D1"]
    expected = {
        5: ("loaded", 0),
        6: ("held_back", 0),
        7: ("invalid", 0),
        8: ("held_back", 0),
    }
    assert get_file_outcomes(audit_df) == expected


def test_late_arriving_snapshot_does_not_overwrite_newer_reference_data(
    spark, warehouse
):
    load(warehouse, make_landing_df(spark, clinics(9, "new")), [CLINICS])
    load(warehouse, make_landing_df(spark, clinics(1, "old")), [CLINICS])
    assert stored(warehouse, "clinics") == ["new"]


def test_missing_feed_is_audited_as_failure_once(spark, warehouse):
    landing_df = make_landing_df(spark, patients(1, a=1))
    audit_rows = load_activity(warehouse, landing_df).collect()
    assert sorted((row.status, row.outcome) for row in audit_rows) == [
        *[("failed", "missing")] * 4,
        ("success", "loaded"),
    ]
    assert load_activity(warehouse, landing_df).isEmpty()


def test_retry_after_audit_failure_is_idempotent_without_watermark(spark, warehouse):
    landing_df = make_landing_df(spark, patients(1, a=None, b=None), clinics(1, "C1"))
    with patch.object(audit, "record_outcomes", side_effect=OSError), pytest.raises(
        OSError
    ):
        load(warehouse, landing_df, [PATIENTS, CLINICS])
    assert warehouse.read(AUDIT_TABLE).isEmpty()

    audit_df = load(warehouse, landing_df, [PATIENTS, CLINICS])
    assert stored(warehouse, "patients") == ["a", "b"]
    assert get_file_outcomes(audit_df) == {1: ("loaded", 2), 2: ("loaded", 1)}


def test_feed_write_failure_is_isolated_and_retried(spark, warehouse):
    appointments_file = "appointments", 1, make_json_file({"appointment_id": "A1"})
    landing_df = make_landing_df(spark, patients(1, a=1), appointments_file)
    original_append = warehouse.append

    def fail_patients_append(name, rows):
        if name == "patients":
            raise OSError("disk full")
        return original_append(name, rows)

    with patch.object(warehouse, "append", fail_patients_append):
        audit_df = load(warehouse, landing_df, [PATIENTS, APPOINTMENTS])
    assert get_file_outcomes(audit_df) == {None: ("error", 0), 2: ("loaded", 1)}
    assert get_file_outcomes(load(warehouse, landing_df, [PATIENTS, APPOINTMENTS])) == {
        1: ("loaded", 1)
    }


def test_backfill_adds_skipped_records_once_and_preserves_watermark(spark, warehouse):
    files = [
        patients(1, a=5),
        patients(2, a=5, late=3, undated=None),
        patients(3, late=3),
    ]
    load(warehouse, make_landing_df(spark, *files), [PATIENTS])
    landing_df = make_landing_df(spark, *files, patients(4, not_loaded_yet=9))

    row_counts = [
        backfill(warehouse, landing_df, [PATIENTS]).first().rows_ingested
        for _ in range(2)
    ]
    assert row_counts == [2, 0]
    assert stored(warehouse, "patients") == ["a", "late", "undated"]
    assert get_high_watermark(warehouse.table("patients"), "updated_at") == datetime(
        2024, 1, 1, 5
    )


def test_typed_batch_write_is_atomic(spark, warehouse):
    batches = {
        PATIENTS: extract_of(
            spark, "patients", {"patient_id": "P1"}, {"patient_id": None}
        ),
        APPOINTMENTS: extract_of(spark, "appointments", {"appointment_id": "A" * 36}),
    }
    audit_df = validate_and_write_batches(warehouse.create(), batches).orderBy(
        "source_name"
    )
    assert audit_df.select("status", "rows_ingested", "error_message").collect() == [
        ("success", 1, None),
        ("failed", 0, "patient_id is missing in 1 rows"),
    ]
    assert stored(warehouse, "patients") == []
    assert warehouse.read("appointments").first()["_ingested_at"]


def test_compaction_writes_sorted_files_with_disjoint_key_ranges(
    spark, warehouse, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    days = [date(2024, 1, 1) + timedelta(i * 37 % 200) for i in range(200)]
    for clinic_id in ("C2", "C1"):
        rows = [
            {"appointment_id": "A", "appointment_date": d, "clinic_id": clinic_id}
            for d in days
        ]
        validate_and_write_batches(
            warehouse, {APPOINTMENTS: extract_of(spark, "appointments", *rows)}
        )

    compact(warehouse, "appointments", target_bytes=10_000)

    paths = warehouse.read("appointments").inputFiles()
    tables = [
        pq.read_table(path, columns=list(APPOINTMENTS.cluster_by)) for path in paths
    ]
    keys_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert len(keys_per_file) > 1
    assert all(
        a < b for a, b in pairwise(key for keys in keys_per_file for key in keys)
    )
    assert len(stored(warehouse, "appointments")) == 400
