"""End-to-end tests of the CLI commands, from input files to exit codes."""

from __future__ import annotations

import re
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from somnolake.cli import main
from somnolake.operators.frames import union_all
from somnolake.plans import run
from somnolake.plans.schemas import MART
from tests.support.compare import assert_same_rows
from tests.support.files import make_arrow_table
from tests.support.small_chain import (
    MART_COLUMNS,
    MART_ROWS,
    make_sample_feeds,
    write_delivery,
)


@pytest.fixture
def command(warehouse):
    """Provide a function that runs a command on the test warehouse and returns its exit code."""

    def run_command(name, *args):
        return main(
            [name, warehouse.root.path, *map(str, args), "--name", warehouse.name]
        )

    return run_command


@pytest.fixture
def landing(tmp_path):
    write_delivery(tmp_path / "landing" / "2025-01-01T020000", make_sample_feeds())
    return tmp_path / "landing"


def get_last_run_steps(warehouse):
    run_log = run.get_run_log(warehouse)
    steps_df = run_log.scan(run_log.batches()[-1:]).orderBy("step_number")
    return {row.step: row for row in steps_df.collect()}


def test_run_handles_files_overwritten_in_place(command, warehouse, tmp_path):
    tables = make_sample_feeds()
    drop_dir = tmp_path / "drop"
    write_delivery(drop_dir, tables)
    assert command("run", drop_dir, "--layout", "drop") == 0
    assert_same_rows(warehouse.read(MART).select(*MART_COLUMNS), MART_ROWS)
    assert get_last_run_steps(warehouse)["all_loads"].rows_ingested == 21

    # Appending an updated patient record duplicates that patient's fact rows and fails the checks.
    tables["patients"][2]["updated_at"] = datetime(2024, 6, 1)
    write_delivery(drop_dir, {"patients": tables["patients"]})
    assert command("run", drop_dir, "--layout", "drop") == 1
    steps = get_last_run_steps(warehouse)
    assert [name for name in steps if steps[name].status == "failed"] == [
        "checks",
        "verdict",
    ]
    assert steps["ingest_patients"].rows_ingested == 1
    assert steps["ingest_appointments"].rows_ingested == 0
    assert (
        warehouse.read(MART).filter("month_year = '2024-02'").first().total_appointments
        == 2
    )

    assert command("run", drop_dir, "--layout", "drop", "--latest-only") == 0
    assert_same_rows(warehouse.read(MART).select(*MART_COLUMNS), MART_ROWS)


def test_run_and_check_fail_without_data(command, tmp_path):
    (tmp_path / "drop").mkdir()
    assert (
        command("run", tmp_path / "drop", "--layout", "drop") == command("check") == 1
    )


def test_failed_build_skips_checks(command, warehouse, landing):
    with patch.object(run, "build", side_effect=OSError):
        assert command("run", landing) == 1
    steps = get_last_run_steps(warehouse)
    statuses = [
        steps[name].status for name in ("all_loads", "build", "checks", "verdict")
    ]
    assert statuses == ["success", "failed", "skipped", "failed"]


def test_individual_commands_with_missing_feed(
    spark, command, warehouse, tmp_path, capsys
):
    tables = make_sample_feeds()
    landing = tmp_path / "landing"
    del tables["clinician_notes"]
    write_delivery(landing / "2025-01-01T020000", tables)

    assert command("setup") == command("load-lists", landing) == 0
    assert command("ingest", landing) == 1
    assert re.search(r"ingest_clinician_notes +failed", capsys.readouterr().out)
    for name in ("compact", "build", "check", "publish-roles", "export"):
        assert command(name) == 0, name
    assert command("backfill", landing) == command("dashboard", "--clinic", "C1") == 0
    assert "0.6667" in capsys.readouterr().out
    mart_df = spark.table(f"{warehouse.name}_for_analyst_role.{MART}")
    assert_same_rows(mart_df.select(*MART_COLUMNS), MART_ROWS)


def test_refresh_updates_mart_after_watch(command, warehouse, landing, tmp_path):
    assert command("watch", landing, "--once", "--whole-runs") == 0
    assert get_last_run_steps(warehouse)["verdict"].status == "success"

    appointment = {**make_sample_feeds()["appointments"][5], "appointment_id": "a7"}
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("appointments", [appointment]),
        tmp_path / "inbox" / "new.parquet",
    )
    assert command("refresh", tmp_path / "inbox", "--once") == 0
    assert (
        warehouse.read(MART).filter("month_year = '2024-02'").first().total_appointments
        == 2
    )


def test_run_fails_until_corrupt_file_is_repaired(command, warehouse, landing):
    workbook = landing / "2025-01-01T020000" / "billing.xlsx"
    original_bytes = workbook.read_bytes()
    workbook.write_bytes(original_bytes[:100])
    assert (
        command("run", landing)
        == command("run", landing)
        == command("ingest", landing)
        == 1
    )
    workbook.write_bytes(original_bytes)
    assert command("run", landing) == 0
    assert_same_rows(warehouse.read(MART).select(*MART_COLUMNS), MART_ROWS)


def test_run_once_jobs_exit_nonzero_on_failure(command, landing, tmp_path):
    (landing / "2025-01-01T020000" / "patients.csv").write_bytes(b"")
    assert (
        command("watch", landing, "--once") == command("watch", landing, "--once") == 1
    )

    (tmp_path / "inbox").mkdir()
    invalid_appointments = make_arrow_table("appointments", [{"appointment_id": "a7"}])
    pq.write_table(invalid_appointments, tmp_path / "inbox" / "new.parquet")
    assert command("refresh", tmp_path / "inbox", "--once") == 1


def test_dashboard_shows_all_clinics(spark, command, warehouse, capsys):
    clinics_df = spark.range(150).selectExpr("format_string('C%03d', id) AS clinic_id")
    warehouse.replace(MART, union_all([warehouse.read(MART), clinics_df]))
    assert command("dashboard") == 0
    assert "C149" in capsys.readouterr().out


def test_query_does_not_overwrite_existing_output(spark, sample_dir, tmp_path):
    args = ["query", "load_health", sample_dir, "--output", str(tmp_path / "health")]
    assert [main(args), main(args)] == [0, 1]
    assert len(pq.read_table(tmp_path / "health"))
