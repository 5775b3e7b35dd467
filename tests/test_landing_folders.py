"""Test ingestion of empty, oversized and rewritten files on disk, using synthetic data."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from somnolake.feeds import APPOINTMENTS, BILLING, PATIENTS
from somnolake.ingestion.audit import get_failing_sources
from somnolake.ingestion.loader import load
from somnolake.sources import pieces
from somnolake.sources.landing import (
    MAX_BODY_SETTING,
    read_drop_folder,
    read_landing_folder,
)
from somnolake.sources.records import list_validation_errors, read_records
from somnolake.streaming.warehouse_jobs import start_ingest
from somnolake.warehouse import AUDIT_TABLE
from tests.support.compare import assert_same_rows
from tests.support.files import make_csv_file, make_json_file, make_workbook_file


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing area"


@pytest.fixture(params=["batch", "stream"])
def take_in(request, spark, warehouse, landing):
    """Provide a function that ingests new landing files and returns each file's latest outcome."""

    def ingest():
        if request.param == "stream":
            start_ingest(
                warehouse, str(landing), feeds=[PATIENTS, BILLING]
            ).awaitTermination()
        else:
            load(
                warehouse, read_landing_folder(spark, str(landing)), [PATIENTS, BILLING]
            )
        audit_df = warehouse.read(AUDIT_TABLE).orderBy("log_id")
        return {row.file_name: row.outcome for row in audit_df.collect()}

    return ingest


def deliver(landing, day, files):
    folder = landing / f"2025-01-0{day}T020000"
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in files.items():
        (folder / name).write_bytes(body)


def bills(*ids):
    return make_workbook_file({"Billing": [[value] for value in ("billing_id", *ids)]})


def make_patients_csv(**update_hours):
    rows = [
        (patient_id, datetime(2024, 1, 1, hour))
        for patient_id, hour in update_hours.items()
    ]
    return make_csv_file(["patient_id", "updated_at"], *rows)


def stored(warehouse, table):
    return sorted(row[0] for row in warehouse.read(table).collect())


def test_empty_workbook_is_invalid_and_blocks_full_refresh(warehouse, landing, take_in):
    deliver(landing, 1, {"billing_1.xlsx": bills("B1"), "billing_2.xlsx": bills("B2")})
    take_in()
    deliver(landing, 2, {"billing_1.xlsx": bills("B1"), "billing_2.xlsx": b""})
    assert take_in() == {"billing_1.xlsx": "held_back", "billing_2.xlsx": "invalid"}
    assert stored(warehouse, "billing") == ["B1", "B2"]

    deliver(landing, 3, {"patients 100%.csv": b""})
    assert take_in()["patients 100%.csv"] == "invalid"


def test_oversized_files_do_not_block_ingestion(warehouse, landing, take_in, setting):
    setting(MAX_BODY_SETTING, "100")
    large_batch = {f"large{i}": 1 for i in range(10)}
    deliver(
        landing,
        1,
        {
            "patients [1].csv": make_patients_csv(**large_batch),
            "billing.xlsx": bills("B1"),
        },
    )
    deliver(landing, 2, {"patients.csv": make_patients_csv(small=2)})
    expected = {
        "patients [1].csv": "loaded",
        "patients.csv": "loaded",
        "billing.xlsx": "invalid",
    }
    assert take_in() == expected
    assert stored(warehouse, "patients") == [*large_batch, "small"]


@pytest.mark.parametrize("feed", [PATIENTS, APPOINTMENTS], ids=lambda feed: feed.name)
def test_chunked_read_matches_whole_file_read(
    spark, landing, setting, monkeypatch, feed
):
    ids = ["plain", 'a "}" b', "two\r\nlines,\n\n{}", "\\", "é😴", '",'] * 4
    if feed is PATIENTS:
        body = make_csv_file([feed.key], *([value] for value in ids))
        valid = [body, b"\xef\xbb\xbf" + body + b'\n\n5 ft 11"\nlast', b"patient_id\n"]
        invalid = [
            body + b'"open\nend',
            body + b"one,two\n",
            body + b"\xff",
            b"shoe," + body,
        ]
    else:
        body = make_json_file(*({feed.key: value} for value in ids))
        valid = [
            body,
            make_json_file(*({feed.key: value} for value in ids[1:]), indent=2),
            b"[ ]",
        ]
        invalid = [
            body[:-1],
            body[:-9],
            body + b"x",
            body[:-1] + b",]",
            body.replace(b"}, {", b"} {"),
        ]
        invalid += [body[:-1] + b', {"status": "no id"}]']
    file_names = [
        f"{feed.name}_{i}.{feed.file_format}" for i in range(len(valid + invalid))
    ]
    deliver(landing, 1, dict(zip(file_names, valid + invalid, strict=True)))

    def read_and_validate():
        files_df = read_landing_folder(spark, str(landing))
        records = read_records(files_df, feed).dropna(subset="record_number").collect()
        valid_records = [row for row in records if row.file_name in file_names[:3]]
        return valid_records, list_validation_errors(files_df, feed).collect()

    records, errors = read_and_validate()
    assert {row.file_name for row in errors} == set(file_names[3:])
    setting(MAX_BODY_SETTING, "1")
    setting("spark.sql.files.maxPartitionBytes", "250")
    monkeypatch.setattr(pieces, "RECORDS_PER_PIECE", 4)
    for chunked_rows, expected_rows in zip(
        read_and_validate(), (records, errors), strict=True
    ):
        assert_same_rows(chunked_rows, expected_rows)


def test_streaming_ingest_handles_empty_landing_folder(warehouse, landing):
    landing.mkdir()
    start_ingest(warehouse, str(landing)).awaitTermination()
    deliver(landing, 1, {})
    start_ingest(warehouse, str(landing)).awaitTermination()
    assert warehouse.read(AUDIT_TABLE).isEmpty()


def test_repaired_and_rewritten_files_load_missing_records(warehouse, landing, take_in):
    def ingest_and_get_failures():
        take_in()
        return get_failing_sources(warehouse, [PATIENTS, BILLING])

    deliver(
        landing,
        1,
        {"patients_1.csv": make_patients_csv(a=9), "patients_2.csv": b'"cut short'},
    )
    deliver(landing, 1, {"billing_1.xlsx": bills("B1"), "billing_2.xlsx": b"cut short"})
    assert (
        ingest_and_get_failures()
        == ingest_and_get_failures()
        == {"ingest_patients", "ingest_billing"}
    )

    deliver(
        landing,
        1,
        {
            "patients_1.csv": make_patients_csv(a=9, b=3),
            "patients_2.csv": make_patients_csv(c=5),
        },
    )
    deliver(landing, 1, {"billing_2.xlsx": bills("B2")})
    assert ingest_and_get_failures() == ingest_and_get_failures() == set()
    assert stored(warehouse, "patients") == ["a", "b", "c"]
    assert stored(warehouse, "billing") == ["B1", "B2"]


def test_drop_folder_detects_modified_file_when_another_is_newer(
    spark, warehouse, tmp_path
):
    (tmp_path / "billing.xlsx").write_bytes(bills("B1"))
    for mtime, body in (
        (60, make_patients_csv(a=1)),
        (120, make_patients_csv(a=1, b=2)),
    ):
        (tmp_path / "patients.csv").write_bytes(body)
        os.utime(tmp_path / "patients.csv", (mtime, mtime))
        load(warehouse, read_drop_folder(spark, str(tmp_path)), [PATIENTS])
    assert stored(warehouse, "patients") == ["a", "b"]
