"""Streaming jobs produce exactly-once results, even after failing between a write and its commit."""

from __future__ import annotations

import os
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from somnolake.functions.dates import REPORTING_DATE
from somnolake.operators.frames import literal_frame
from somnolake.plain_sql import load_sql
from somnolake.plans.schemas import MART
from somnolake.quality.suite import get_check_log
from somnolake.sources.extracts import EXTRACT_SCHEMAS, read_extract
from somnolake.storage.tables import Table
from somnolake.streaming import warehouse_jobs
from somnolake.streaming.alerts import SevereStudyAlerts
from somnolake.streaming.billing_match import BillingMatch
from somnolake.streaming.bookings import DailyBookings
from somnolake.streaming.episodes import CareEpisodes
from somnolake.streaming.quality_monitor import QualityMonitor
from somnolake.streaming.runner import read_arrivals, start_stream
from somnolake.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_same_rows, open_duckdb
from tests.support.files import make_arrow_table, extract_of, write_data_folder
from tests.support.small_chain import (
    MART_COLUMNS,
    MART_ROWS,
    make_sample_feeds,
    write_delivery,
)

# Reference SQL query name -> (job class, static tables, streaming tables).
JOBS = {
    "stream_daily_bookings": (DailyBookings, [], ["appointments"]),
    "stream_severe_study_alerts": (SevereStudyAlerts, ["clinics"], ["sleep_studies"]),
    "stream_billing_match": (BillingMatch, [], ["appointments", "billing"]),
    "stream_care_episodes": (CareEpisodes, [], ["appointments"]),
    "stream_quality_monitor": (
        QualityMonitor,
        ["patients", "clinics"],
        ["appointments"],
    ),
}


def create_inbox_and_stream(folder, table_name):
    inbox = Table(folder / table_name, EXTRACT_SCHEMAS[table_name])
    return inbox, read_arrivals(folder.spark, inbox.location().path, inbox.schema)


@contextmanager
def stopping_after(target, method):
    """Inject a stream failure after the method returns, before the micro-batch is committed."""
    original_method = getattr(target, method)

    def call_then_fail(*args):
        original_method(*args)
        raise OSError("power cut")

    with patch.object(target, method, call_then_fail):
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_rows_and_batch_replay(spark, odd_dir, folder, name):
    job_class, static_tables, streaming_tables = JOBS[name]
    read_table = partial(read_extract, spark, odd_dir)
    inboxes, streams = zip(
        *(create_inbox_and_stream(folder, table) for table in streaming_tables),
        strict=True,
    )

    def create_job():
        return job_class(folder / "job", *map(read_table, static_tables))

    def append_hash_bucket(bucket):
        for inbox, df in zip(inboxes, map(read_table, streaming_tables), strict=True):
            inbox.append(df.filter(F.pmod(F.hash(*df.columns), 2) == bucket))

    append_hash_bucket(0)
    create_job().start(*streams).awaitTermination()
    append_hash_bucket(1)
    failing_job = create_job()
    with stopping_after(failing_job.table, "append"):
        failing_job.start(*streams).awaitTermination()
    create_job().start(*streams).awaitTermination()

    assert_matches_sql(create_job().table.read(), open_duckdb(odd_dir), load_sql(name))


def test_running_job_merges_episodes_on_late_arriving_appointment(spark, folder):
    inbox, stream = create_inbox_and_stream(folder, "appointments")
    job = CareEpisodes(folder / "job")
    appointment = make_sample_feeds()["appointments"][0]
    first = date(2024, 1, 1)
    middle = date(2024, 1, 31)
    last = date(2024, 3, 1)
    query = job.start(stream, every_minutes=1 / 60)

    def ingest_and_get_episodes(*days):
        appointments = [{**appointment, "appointment_date": day} for day in days]
        inbox.append(extract_of(spark, "appointments", *appointments))
        query.processAllAvailable()
        return sorted(job.table.read().collect())

    try:
        assert ingest_and_get_episodes(first, last) == [
            ("P1", first, first, 1),
            ("P1", last, last, 1),
        ]
        assert ingest_and_get_episodes(middle) == [("P1", first, last, 3)]
    finally:
        query.stop()


def test_files_with_old_modification_times_are_processed(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    bookings = DailyBookings(warehouse.root / "bookings")

    for day, modified_at in ((1, datetime(2025, 1, 1)), (2, datetime(2023, 1, 1))):
        appointment = {
            **make_sample_feeds()["appointments"][0],
            "created_at": datetime(2024, 1, day),
        }
        delivery_dir = landing_dir / f"2025-01-0{day}T020000"
        extract_path = inbox / f"{day}.parquet"
        write_delivery(delivery_dir, {"appointments": [appointment]})
        pq.write_table(make_arrow_table("appointments", [appointment]), extract_path)
        for path in (delivery_dir / "appointments.json", extract_path):
            os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))

        warehouse_jobs.start_ingest(warehouse, str(landing_dir)).awaitTermination()
        stream = read_arrivals(spark, str(inbox), EXTRACT_SCHEMAS["appointments"])
        bookings.start(stream).awaitTermination()

    total_appointments = bookings.table.read().first().total_appointments
    assert (warehouse.read("appointments").count(), total_appointments) == (2, 2)


def test_files_are_reprocessed_after_write_failure(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_delivery(
        landing_dir / "2025-01-01T020000", {"patients": make_sample_feeds()["patients"]}
    )
    source_path = str(landing_dir)
    original_append = warehouse.append

    def fail_patients_append(name, df):
        if name == "patients":
            raise OSError("disk full")
        return original_append(name, df)

    with patch.object(warehouse, "append", fail_patients_append):
        with pytest.raises(StreamingQueryException, match="could not be stored"):
            warehouse_jobs.start_ingest(warehouse, source_path).awaitTermination()
    warehouse_jobs.start_ingest(warehouse, source_path).awaitTermination()

    assert warehouse.read("patients").count() == 3


def test_refresh_failure_after_append_does_not_duplicate_appointments(
    spark, folder, tmp_path
):
    tables = make_sample_feeds()
    inbox, stream = create_inbox_and_stream(folder, "appointments")
    inbox.append(extract_of(spark, "appointments", *tables.pop("appointments")))
    warehouse = Warehouse.over_extracts(
        spark, write_data_folder(tmp_path, **tables), tables
    )
    start_refresh = partial(
        warehouse_jobs.start_refresh, warehouse, stream, today=REPORTING_DATE
    )

    with stopping_after(warehouse, "append"):
        start_refresh().awaitTermination()
    start_refresh().awaitTermination()

    assert_same_rows(warehouse.read(MART).select(*MART_COLUMNS), MART_ROWS)
    assert get_check_log(warehouse).read().groupBy("verdict").count().collect() == [
        (True, 73)
    ]


def test_stream_with_new_checkpoint_fails_instead_of_skipping_batches(spark, folder):
    inbox, stream = create_inbox_and_stream(folder, "appointments")
    inbox.append(extract_of(spark, "appointments", {"appointment_id": "a1"}))
    table = Table(folder / "copy", inbox.schema)
    start_stream(stream, table.append, folder / "first", None).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_stream(stream, table.append, folder / "second", None).awaitTermination()
    assert table.read().count() == 1


def test_billing_match_stays_correct_across_auto_compaction(spark, folder):
    job, day = BillingMatch(folder), date(2024, 1, 1)
    job.seen.max_batches = job.table.max_batches = 2
    schema = "appointment_id string, day date, clinic_id string, billing_id string, amount double"
    for batch_id, billing_id in enumerate([None, "b1", "b2", "b3"]):
        for _ in range(2):
            job.match(
                literal_frame(spark, [("a", day, "C1", billing_id, 1.0)], schema),
                f"job.{batch_id}",
            )
    assert sorted(row.billing_id for row in job.table.read().collect()) == [
        "b1",
        "b2",
        "b3",
    ]
    assert len(job.seen.batches()) == 2
