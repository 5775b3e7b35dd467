"""Test the ingestion jobs against a sequential, pure-Python reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from somnolake.feeds import (
    ACTIVITY_FEEDS,
    BILLING,
    CLINICIANS,
    CLINICS,
    FEEDS,
    INCREMENTAL_FEEDS,
    REFERENCE_FEEDS,
)
from somnolake.history import queries as history
from somnolake.ingestion import queries as ingestion
from somnolake.ingestion.loader import load_all_feeds
from somnolake.sources.landing import read_landing_folder
from somnolake.streaming import queries as streaming
from tests.support.brute_force import (
    LoadResult,
    find_validation_errors,
    load_files_sequentially,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def loaded(data_dir) -> LoadResult:
    return load_files_sequentially(data_dir)


def values(records, columns):
    return [[record.get(column) for column in columns] for record in records]


@pytest.mark.parametrize("feed", ACTIVITY_FEEDS, ids=lambda feed: feed.name)
def test_raw_table(spark, data_dir, loaded, feed):
    expected = values(loaded.tables[feed.name], [*feed.columns, "file_id"])
    assert expected
    assert_same_rows(getattr(ingestion, feed.source_name)(spark, data_dir), expected)


def test_reference_tables(spark, data_dir, loaded):
    records = [
        {**row, "feed": feed.name}
        for feed in REFERENCE_FEEDS
        for row in loaded.tables[feed.name]
    ]
    expected = values(records, ["feed", *CLINICS.columns, *CLINICIANS.columns[:-1]])
    assert_same_rows(ingestion.load_reference_tables(spark, data_dir), expected)


def test_summary_per_delivery_and_source(spark, data_dir, loaded):
    expected = []
    for delivered_at in {file["delivered_at"] for file in loaded.files}:
        for feed in ACTIVITY_FEEDS:
            files = [
                f
                for f in loaded.files
                if (f["delivered_at"], f["feed"]) == (delivered_at, feed.name)
            ]
            invalid_count = sum(not f["good"] for f in files)
            row_count = sum(f["rows"] for f in files)
            status = "success" if files and not invalid_count else "failed"
            expected.append(
                (
                    delivered_at,
                    feed.source_name,
                    len(files),
                    invalid_count,
                    row_count,
                    status,
                )
            )
    assert_same_rows(ingestion.ingest_all(spark, data_dir), expected)


def test_audit_log_after_resumed_load(spark, data_dir, loaded):
    expected = [
        (
            f["file_id"],
            feed.source_name,
            f["file_name"],
            f["rows"],
            f["good"],
            f["good"],
        )
        for feed in INCREMENTAL_FEEDS
        for f in loaded.files
        if f["feed"] == feed.name
    ]
    audit_log = ingestion.ingest_resume_audit(spark, data_dir).collect()
    actual = [
        (*row[:4], row.status == "success", not row.error_message) for row in audit_log
    ]
    assert_same_rows(actual, expected)


def test_reports_all_validation_errors_for_invalid_files_only(spark, data_dir, loaded):
    invalid_files = {
        (file["feed"], file["file_id"]) for file in loaded.files if not file["good"]
    }
    errors = ingestion.file_problems(spark, data_dir).collect()
    assert invalid_files
    assert {(row.feed, row.file_id) for row in errors} == invalid_files
    assert_same_rows(
        [
            (row.feed, row.file_id, row.record_number, row.column_name, row.rule)
            for row in errors
        ],
        [
            (file["feed"], file["file_id"], *error)
            for file in loaded.files
            for error in find_validation_errors(file, FEEDS[file["feed"]])
        ],
    )


def test_backfilled_records(spark, data_dir, loaded):
    expected = []
    for feed in INCREMENTAL_FEEDS:
        stored_keys = {
            (row[feed.key], row[feed.cursor]) for row in loaded.tables[feed.name]
        }
        files = [
            file for file in loaded.files if file["good"] and file["feed"] == feed.name
        ]
        columns = [feed.key, feed.cursor, *feed.columns]
        delivered_rows = {
            tuple(row) for file in files for row in values(file["records"], columns)
        }
        expected += [
            (feed.name, *row[:2])
            for row in delivered_rows
            if row[:2] not in stored_keys
        ]
    assert expected
    assert_same_rows(ingestion.backfill_skipped_records(spark, data_dir), expected)


def test_streamed_records(spark, data_dir, loaded):
    expected = [
        (feed.name, row[feed.key], row["patient_id"], row[feed.cursor], row["file_id"])
        for feed in INCREMENTAL_FEEDS
        for row in loaded.tables[feed.name]
    ]
    assert_same_rows(streaming.stream_ingest(spark, data_dir), expected)


def test_landing_folder_load_matches_extract_table_load(
    spark, warehouse, loaded, tmp_path
):
    feeds = {feed.name: feed for feed in (*REFERENCE_FEEDS, *ACTIVITY_FEEDS)}
    for file in loaded.files:
        delivery_dir = tmp_path / "landing" / f"{file['delivered_at']:%Y-%m-%dT%H%M%S}"
        delivery_dir.mkdir(parents=True, exist_ok=True)
        name = f"{file['feed']}_{file['file_id']}.{feeds[file['feed']].file_format}"
        (delivery_dir / name).write_bytes(file["body"])

    load_all_feeds(warehouse, read_landing_folder(spark, str(tmp_path / "landing")))

    for name, feed in feeds.items():
        stored_df = warehouse.read(name).select(feed.columns)
        assert_same_rows(stored_df, values(loaded.tables[name], feed.columns))


def test_changes_between_billing_refreshes(spark, data_dir, loaded):
    def sum_amounts(records):
        amounts = [record[BILLING.columns.index("amount")] for record in records]
        amounts = [amount for amount in amounts if amount is not None]
        return sum(amounts) if amounts else None

    expected, previous_snapshot = [], defaultdict(set)
    for delivered_at, records in loaded.refreshes[BILLING.name].items():
        snapshot = defaultdict(set)
        for row in values(records, BILLING.columns):
            snapshot[row[0]].add(tuple(row))
        for billing_id in set(previous_snapshot) | set(snapshot):
            old = previous_snapshot[billing_id]
            new = snapshot[billing_id]
            if old != new:
                change = "changed" if old and new else "added" if new else "removed"
                expected.append(
                    (
                        delivered_at,
                        billing_id,
                        change,
                        sum_amounts(old),
                        sum_amounts(new),
                    )
                )
        previous_snapshot = snapshot
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(history.billing_refresh_changes(spark, data_dir), expected)


def test_clinician_history(spark, data_dir, loaded):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    expected, open_periods = [], {}
    for delivered_at, records in loaded.refreshes[CLINICIANS.name].items():
        rows = values(records, ["clinician_id", "clinic_id", "specialty"])
        snapshot = {
            clinician_id: attrs
            for clinician_id, *attrs in sorted(rows, key=nulls_first_key)
        }
        for clinician_id, (valid_from, attrs) in list(open_periods.items()):
            if snapshot.get(clinician_id) != attrs:
                expected.append((clinician_id, valid_from, delivered_at, *attrs, False))
                del open_periods[clinician_id]
        for clinician_id, attrs in snapshot.items():
            open_periods.setdefault(clinician_id, (delivered_at, attrs))
    for clinician_id, (valid_from, attrs) in open_periods.items():
        expected.append((clinician_id, valid_from, None, *attrs, True))
    assert_same_rows(history.clinician_history(spark, data_dir), expected)
