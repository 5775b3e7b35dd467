"""Tests for reading source files. All records and malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from somnolake.feeds import APPOINTMENTS, BILLING, CLINICS, PATIENTS
from somnolake.sources import xlsx
from somnolake.sources.landing import read_drop_folder, read_landing_folder
from somnolake.sources.records import list_validation_errors, read_records
from tests.support.compare import assert_same_rows
from tests.support.files import (
    make_csv_file,
    make_json_file,
    make_landing_df,
    make_workbook_file,
)


def records(spark, feed, *contents):
    landing_df = make_landing_df(
        spark, *((feed.name, 1, content) for content in contents)
    )
    return sorted(read_records(landing_df, feed).collect(), key=lambda row: row.file_id)


def assert_problems(spark, feed, cases):
    """Assert that each (content, message) case produces an error containing the message."""
    rows = records(spark, feed, *(content for content, _ in cases))
    for file_id, (content, message) in enumerate(cases, start=1):
        errors = [row.problem or "" for row in rows if row.file_id == file_id]
        assert any(message in error for error in errors), (content[:60], errors)


def test_csv_columns_are_mapped_by_header_per_file(spark):
    first_csv = b"\xef\xbb\xbfCITY,Clinic_Id,clinic_name\r\nElm,C1, North \r\n"
    second_csv = b'"clinic_name",clinic_id\n"South, ""old""\r\nwing",C2'
    rows = records(spark, CLINICS, first_csv, second_csv)
    assert [(row.problem, *row[-4:]) for row in rows] == [
        (None, "C1", " North ", "Elm", None),
        (None, "C2", 'South, "old"\r\nwing', None, None),
    ]


def test_only_exact_null_markers_are_parsed_as_null(spark):
    nulls = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]
    non_nulls = ["na", " NA", " "]
    content = make_csv_file(
        ["patient_id", "first_name"], *(["P", name] for name in nulls + non_nulls)
    )
    assert [row.first_name for row in records(spark, PATIENTS, content)] == [
        None
    ] * 8 + non_nulls


def test_timezone_offset_is_dropped_without_conversion(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00Z",
        "2024-03-10T02:30:00.000-05:00",
    ]
    timestamps += ["2024-03-10T02:30", "2024-03-10T02:30Z", "2024-03-10 02:30+0100"]
    content = make_csv_file(
        ["patient_id", "updated_at"], *(["P", ts] for ts in timestamps)
    )
    actual = {row.updated_at for row in records(spark, PATIENTS, content)}
    assert actual == {datetime(2024, 3, 10, 2, 30)}


def test_integer_column_accepts_zero_fractional_part(spark):
    appointments = (
        {"appointment_id": "A", "duration_minutes": n} for n in (30.0, "-5.00", 0.5)
    )
    rows = records(spark, APPOINTMENTS, make_json_file(*appointments))
    actual = [(row.duration_minutes, bool(row.problem)) for row in rows]
    assert actual == [(30, False), (-5, False), (None, True)]


def test_lists_all_validation_errors_per_file(spark):
    header = ["patient_id", "shoe", "gender", "Gender", "hat", "date_of_birth"]
    content = make_csv_file(
        header, ["", 1, "x" * 11, "", 1, "soon"], ["P2"], ["P3", 1, "F", "F", 1, "?"]
    )
    files = [("patients", 1, content + b'"open'), ("patients", 1, b"P1,Ana\nP2,Ben")]
    errors_df = list_validation_errors(make_landing_df(spark, *files), PATIENTS)
    assert_same_rows(
        errors_df.select("file_id", "record_number", "column_name", "rule"),
        [
            (1, None, None, "unmatched_quote"),
            (1, None, "shoe", "unknown_column"),
            (1, None, "hat", "unknown_column"),
            (1, None, "gender", "repeated_column"),
            (1, 1, "patient_id", "required"),
            (1, 1, "gender", "too_long"),
            (1, 1, "date_of_birth", "invalid"),
            (1, 2, None, "field_count"),
            (1, 3, "date_of_birth", "invalid"),
            (2, None, None, "no_header"),
        ],
    )


def test_length_limits_count_code_points(spark):
    content = make_csv_file(["patient_id"], ["😴" * 36], ["😴" * 37])
    errors = [row.problem for row in records(spark, PATIENTS, content)]
    assert errors == [None, "record 2: patient_id is longer than 36 characters"]


def test_invalid_csv_files_report_errors(spark):
    cases = [
        (b"", "no header"),
        (b"P1,Ana\n", "no header"),
        (b"patient_id,shoe_size\nP1,9\n", "unknown column: shoe_size"),
        (b"patient_id,PATIENT_ID\nP1,P2\n", "named twice"),
        (b"patient_id,gender\nP1,F\nP2\n", "record 2 has 1 fields"),
        (b"patient_id,gender\nP1,F,x\n", "record 1 has 3 fields"),
        (b'patient_id,gender\nP1,"F', "quote is unmatched"),
        (b"patient_id\n\xff\n", "not UTF-8"),
        (b"patient_id,gender\nNULL,F\n", "patient_id is missing"),
        (b"gender\nF\n", "patient_id is missing"),
        (b"patient_id,date_of_birth\nP1,2023-02-29\n", "no valid date"),
        (b"patient_id,date_of_birth\nP1,2024\n", "no valid date"),
        (b"patient_id,is_active\nP1,y\n", "no valid boolean"),
    ]
    assert_problems(spark, PATIENTS, cases)


def test_error_messages_do_not_leak_patient_data(spark):
    contents = b"P1,Secret\n", b"patient_id,date_of_birth\nP1,Secret\n"
    assert not any(
        "secret" in row.problem.lower() for row in records(spark, PATIENTS, *contents)
    )


def test_json_preserves_strings_and_ignores_extra_keys(spark):
    content = make_json_file(
        {
            "notes": 'a "]" b',
            "appointment_id": "A1",
            "status": "",
            "appointment_type": "NA",
        },
        {"appointment_id": "A2", "status": "é\n😴", "duration_minutes": -5},
    )
    rows = records(spark, APPOINTMENTS, content)
    assert [
        (r.problem, r.status, r.appointment_type, r.duration_minutes) for r in rows
    ] == [
        (None, "", "NA", None),
        (None, "é\n😴", None, -5),
    ]


def test_invalid_json_files_report_errors(spark):
    record = b'{"appointment_id": "A1"}'
    malformed = [
        b"",
        record,
        b"[" + record,
        b"[%s] x" % record,
        b"[%s,]" % record,
        b"[null]",
        b"[1]",
    ]
    cases = [
        *((content, "not one JSON array") for content in malformed),
        (make_json_file({"appointment_id": {"nested": 1}}), "flat objects"),
        (make_json_file({"status": "completed"}), "appointment_id is missing"),
        (
            make_json_file({"appointment_id": "A1", "duration_minutes": "long"}),
            "no valid bigint",
        ),
    ]
    assert_problems(spark, APPOINTMENTS, cases)


@pytest.mark.parametrize(
    "shared", [True, False], ids=["shared strings", "inline strings"]
)
def test_xlsx_parses_blank_cells_and_serial_dates(spark, shared):
    sheet = [
        ["Amount", "billing_id", "service_code", "service_date", "created_at"],
        [12.5, "B1", None, 45351, 45351.49999999],
        [None, "B2", " <a> ", "2024-03-01", "2024-03-01T08:00:00Z"],
    ]
    rows = records(
        spark, BILLING, make_workbook_file({"Cover": [["x"]], "Billing": sheet}, shared)
    )
    assert [
        (r.problem, r.amount, r.service_code, r.service_date, r.created_at)
        for r in rows
    ] == [
        (None, 12.5, None, date(2024, 2, 29), datetime(2024, 2, 29, 12)),
        (None, None, " <a> ", date(2024, 3, 1), datetime(2024, 3, 1, 8)),
    ]


def test_xlsx_parses_rich_text_escapes_formulas_and_cells_without_references():
    rich_text = "<is><r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>hint</t></rPh></is>"
    sheet = f'<row/><row><c t="inlineStr">{rich_text}</c><c/><c><f>1+1</f><v>2</v></c></row>'
    rows = xlsx.iter_sheet_rows(make_workbook_file({"Billing": sheet}), "Billing")
    assert list(rows) == [["a\rb", "", "2"]]


def test_blank_sheet_has_no_records_or_errors(spark):
    [row] = records(spark, BILLING, make_workbook_file({"Billing": []}))
    assert (row.record_number, row.problem) == (None, None)


def test_invalid_xlsx_files_report_errors(spark):
    def make_billing_workbook(*rows):
        return make_workbook_file({"Billing": [["billing_id", "amount"], *rows]})

    cases = [
        (make_billing_workbook(["B1", 1])[:200], "cannot be read"),
        (make_workbook_file({"Other": [["billing_id"]]}), "no sheet is named Billing"),
        (make_workbook_file({"Billing": "<row><c>"}), "cannot be read"),
        (make_billing_workbook(["B1", "ten"]), "no valid double"),
        (make_billing_workbook([None, 1]), "billing_id is missing"),
        (make_billing_workbook(["B1", 1, "stray"]), "no column name"),
    ]
    assert_problems(spark, BILLING, cases)


@pytest.mark.parametrize(
    "feed", [PATIENTS, APPOINTMENTS, BILLING], ids=lambda feed: feed.name
)
@pytest.mark.parametrize("count", [0, 30_000])
def test_empty_and_large_files_are_read_completely(spark, feed, count):
    ids = [f"id{i}" for i in range(1, count + 1)]
    rows = [[value] for value in (feed.key, *ids)]
    content = {
        "csv": make_csv_file(*rows),
        "json": make_json_file(*({feed.key: value} for value in ids)),
        "xlsx": make_workbook_file({"Billing": rows}),
    }[feed.file_format]
    actual = [
        (row.record_number, row[feed.key], row.problem)
        for row in records(spark, feed, content)
    ]
    expected = [
        (record_number, value, None) for record_number, value in enumerate(ids, start=1)
    ]
    assert actual == (expected or [(None, None, None)])


def test_landing_folder_lists_only_feed_files_from_completed_deliveries(
    spark, tmp_path
):
    for dir_name in ("2025-01-31T020000", "uploading"):
        (tmp_path / dir_name).mkdir()
        for file_name in ("clinician_notes 1.json", "clinicians.csv", "readme.txt"):
            (tmp_path / dir_name / file_name).write_bytes(b"x")
    files_df = read_landing_folder(spark, str(tmp_path)).select(
        "feed", "file_name", "delivered_at"
    )
    assert sorted(files_df.collect()) == [
        ("clinician_notes", "clinician_notes 1.json", datetime(2025, 1, 31, 2)),
        ("clinicians", "clinicians.csv", datetime(2025, 1, 31, 2)),
    ]


def test_each_drop_folder_read_gets_one_new_delivery_timestamp(spark, tmp_path):
    for file_name in ("patients.csv", "billing_report.xlsx"):
        (tmp_path / file_name).write_bytes(b"x")
    first, second = (
        dict(
            read_drop_folder(spark, str(tmp_path))
            .select("feed", "delivered_at")
            .collect()
        )
        for _ in range(2)
    )
    assert (
        first["patients"] == first["billing"] < second["patients"] == second["billing"]
    )
