"""Synthetic sample data for two clinics, with hand-calculated expected mart rows."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from somnolake.feeds import FEEDS
from tests.support.files import make_csv_file, make_json_file, make_workbook_file

AUDIT_TIMESTAMPS = {
    "created_at": datetime(2024, 1, 1, 9),
    "updated_at": datetime(2024, 1, 1, 9),
}

MART_COLUMNS = (
    "clinic_id",
    "month_year",
    "total_appointments",
    "appointment_completion_rate",
    "total_studies",
    "study_completion_rate",
    "followup_compliance_rate",
    "total_billed_amount",
    "total_collected_amount",
)
MART_ROWS = [
    ("C1", "2024-01", 4, 0.75, 2, 0.5, 0.6667, 175.0, 150.0),
    ("C1", "2024-03", 1, 1.0, 0, None, 0.0, 0.0, 0.0),
    ("C2", "2024-02", 1, 0.0, 0, None, None, 0.0, 0.0),
    ("C2", "2024-04", 0, None, 1, 1.0, None, 0.0, 0.0),
]


def make_sample_feeds() -> dict[str, list[dict]]:
    """Return fresh sample records for all seven feeds. The records pass every quality check."""
    return {
        "clinics": _make_records(
            "clinic_id clinic_name", [("C1", "North"), ("C2", "South")]
        ),
        "clinicians": _make_records("clinician_id clinic_id", [("D1", "C1")]),
        "patients": _make_records(
            "patient_id email",
            [("P1", "one@example.org"), ("P2", "two@example.org"), ("P3", None)],
            clinic_id="C1",
            date_of_birth=date(1980, 5, 6),
            gender="f",
        ),
        "appointments": _make_records(
            "appointment_id patient_id clinic_id appointment_date status",
            [
                ("a1", "P1", "C1", date(2024, 1, 1), "completed"),
                ("a2", "P1", "C1", date(2024, 1, 31), "cancelled"),
                ("a3", "P1", "C1", date(2024, 3, 2), "COMPLETED"),
                ("a4", "P2", "C1", date(2024, 1, 15), "completed"),
                ("a5", "P2", "C1", date(2024, 1, 15), "completed"),
                ("a6", "P3", "C2", date(2024, 2, 5), "no_show"),
            ],
            clinician_id="D1",
        ),
        "sleep_studies": _make_records(
            "study_id clinic_id study_date status ahi_score",
            [
                ("s1", "C1", date(2024, 1, 10), "completed", 5.0),
                ("s2", "C1", date(2024, 1, 11), "failed", None),
                ("s3", "C2", date(2024, 4, 1), "completed", 30.0),
            ],
            patient_id="P1",
        ),
        "clinician_notes": _make_records(
            "note_id patient_id clinician_id", [("n1", "P1", "D1")]
        ),
        "billing": _make_records(
            "billing_id clinic_id service_date amount billing_status",
            [
                ("b1", "C1", date(2024, 1, 1), 100.0, "paid"),
                ("b2", "C1", date(2024, 1, 15), 50.0, "approved"),
                ("b3", "C1", date(2024, 1, 15), 25.0, "denied"),
                ("b4", "C1", date(2024, 1, 20), -10.0, "paid"),
                ("b5", "C2", date(2024, 6, 1), 80.0, "paid"),
            ],
            patient_id="P1",
        ),
    }


def write_delivery(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write each feed as one file in its own format."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        feed = FEEDS[name]
        rows = [
            feed.columns,
            *([record.get(c) for c in feed.columns] for record in records),
        ]
        body_by_format = {
            "csv": make_csv_file(*rows),
            "json": make_json_file(*records, indent=2),
            "xlsx": make_workbook_file({"Billing": rows}),
        }
        (folder / f"{name}.{feed.file_format}").write_bytes(
            body_by_format[feed.file_format]
        )


def _make_records(columns: str, rows: list[tuple], **defaults: object) -> list[dict]:
    return [
        {**AUDIT_TIMESTAMPS, **defaults, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]
