"""A small edge-case dataset full of nulls, ties, duplicates, malformed strings and hot keys.

All names, contact details and notes are synthetic.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from somnolake.feeds import BILLING, FEEDS, REFERENCE_FEEDS, Feed
from tests.support.files import (
    make_csv_file,
    make_json_file,
    make_workbook_file,
    write_data_folder,
)

DAYS = [
    date(2024, 5, 2) + timedelta(days)
    for days in (0, 0, 1, 29, 30, 31, 60, 61, 92, 213, 244)
]
EDGE_CASE_DAYS = [
    None,
    date(1970, 1, 1),
    date(2023, 5, 31),
    date(2025, 1, 2),
    date(2042, 3, 1),
]
TIMES = [
    datetime(day.year, day.month, day.day, hour) for day in DAYS for hour in (0, 23)
]
ARRIVAL_TIMES = [
    datetime(2024, month, 1, hour) for month in (3, 6, 7, 11, 12) for hour in (0, 2)
]
NAMES = [
    "Ana",
    " ana ",
    "Anna",
    "ÁNA",
    "Bo",
    'Bo "B"',
    "Li\n",
    "李",
    "Zoë 😴",
    "",
    None,
    "n" * 51,
]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1984, 12, 31),
    date(1985, 1, 1),
    date(2030, 1, 1),
    None,
]
SCORES = [None, math.nan, -1.0, 0.0, 4.9, 5.0, 14.9, 15.0, 29.9, 30.0, 61.5, 999.9]

VALUES_BY_COLUMN = {
    "patient_id": [f"P{n}" for n in range(40)]
    + ["WALKIN"] * 4
    + [None, "", "p1", "P1 ", "x" * 37],
    "clinic_id": ["ST001"] * 4
    + ["ST002", "ST003", "ST004", "st001", "a/b", "", None, "NOWHERE"],
    "clinician_id": ["D1", "D1", "D2", "D3", "D4", "d1", "", None],
    "appointment_id": [f"A{n}" for n in range(250)]
    + ["A-HOT"] * 12
    + [None] * 8
    + [""],
    "study_id": [f"S{n}" for n in range(120)] + [None] * 4,
    "note_id": [f"N{n}" for n in range(120)] + [None] * 4,
    "billing_id": [f"B{n}" for n in range(200)] + [None] * 6,
    "clinic_name": ["North", " North ", "Süd", None],
    "city": ["Elm", None, "c" * 51],
    "province": ["East", "East", "West", " West", None],
    "first_name": NAMES,
    "last_name": ["Lee", "lee", "Leé", "Le", "Leeds", None],
    "specialty": ["Sleep", " Sleep", "Lungs", None],
    "date_of_birth": BIRTH_DATES,
    "gender": ["M", " f ", "Other", "x", "", "F\t", None],
    "email": [f" User{n}@Example.org" for n in range(20)]
    + ["user1@example.org", "none", "", None],
    "phone": [f"(555) 010-{n}" for n in range(20)]
    + ["555.0101", "000-0000", "n/a", None],
    "is_active": [True, True, False, None],
    "appointment_date": DAYS * 3 + EDGE_CASE_DAYS,
    "study_date": DAYS * 3 + EDGE_CASE_DAYS,
    "service_date": DAYS * 3 + EDGE_CASE_DAYS + [date(2024, 10, 3), date(2024, 11, 2)],
    "appointment_type": [
        "initial_consult",
        " Follow_Up",
        "sleep_study_review",
        "CPAP_followup",
        "télé",
        None,
    ],
    "status": ["completed"] * 5
    + [
        " Completed ",
        "scheduled",
        "cancelled",
        "NO_SHOW",
        "pending",
        "failed",
        "",
        "done\n",
        None,
    ],
    "duration_minutes": [15, 30, 45, 0, -15, None],
    "study_type": ["polysomnography", " HOME_sleep_test", "nap", None],
    "ahi_score": SCORES,
    "odi_score": SCORES,
    "spo2_nadir": [None, math.nan, 9.0, 50.0, 81.5, 88.0, 93.25, 100.0],
    "note_type": [
        "assessment",
        " Follow_up",
        "treatment_plan",
        "progress_note",
        "memo",
        None,
    ],
    "content": [
        "Slept well.",
        " Mask fits.\r\nNo leak 😴 ",
        "  ",
        "",
        None,
        "12",
        "long " * 900,
    ],
    "service_code": ["a1", "A1 ", "B2", "", None],
    "service_description": [" Visit ", "Study, overnight", None],
    "amount": [80.1, 80.1, 80.1, 0.07, 12345.67, 0.0, -20.5, math.nan, None],
    "insurance_provider": ["Acme", " Acme", "ACME", "", None],
    "billing_status": [
        "paid",
        " Approved",
        "DENIED",
        "pending",
        "pending",
        "void",
        None,
    ],
    "billing_month": ["2024-05", " 2024-06", "May 2024", None],
    "received_at": ARRIVAL_TIMES,
}
ROW_COUNTS = {
    "clinics": 9,
    "clinicians": 9,
    "patients": 110,
    "appointments": 600,
    "sleep_studies": 300,
    "clinician_notes": 200,
    "billing": 500,
}
DELIVERY_TIMES = [datetime(2024, month, 1, 2) for month in range(7, 13)]


def write_edge_case_data(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    tables = {
        name: _generate_rows(rng, FEEDS[name], count)
        for name, count in ROW_COUNTS.items()
    }
    tables["clinics"] = [
        row for row in tables["clinics"] if row["clinic_id"] != "NOWHERE"
    ]
    tables["billing_corrections"] = _generate_rows(rng, BILLING, 120)
    for name, step in (("appointments", 3), ("sleep_studies", 3), ("patients", 9)):
        for row in tables[name][::step]:
            row["patient_id"] = "WALKIN"
    tables["appointments"] += [
        {**tables["appointments"][0], "appointment_id": "A1"}
    ] * 60
    tables["ingestion_log"] = [
        _generate_ingestion_log_entry(rng, log_id) for log_id in range(1, 200)
    ]

    files = [
        {
            "feed": feed.name,
            "file_name": f"{feed.name}_{part}",
            "delivered_at": delivered_at,
            "body": body,
        }
        for delivery_index, delivered_at in enumerate(DELIVERY_TIMES)
        for feed in FEEDS.values()
        for part, body in enumerate(_generate_delivery(rng, feed, delivery_index))
    ]
    files = [{**file, "file_id": file_id} for file_id, file in enumerate(files)]
    tables["billing_workbooks"] = [
        file for file in files if file["feed"] == BILLING.name
    ]
    tables["extract_files"] = [file for file in files if file["feed"] != BILLING.name]
    return write_data_folder(folder, **tables)


def _generate_rows(rng: Random, feed: Feed, count: int) -> list[dict]:
    """Generate random rows, plus exact duplicates and near-duplicates with one value changed."""

    def sample_value(column: str) -> object:
        return rng.choice(VALUES_BY_COLUMN.get(column, [*TIMES, None]))

    columns = [*feed.columns, "received_at"]
    rows = [{column: sample_value(column) for column in columns} for _ in range(count)]
    for row in rng.sample(rows, count // 4):
        column = rng.choice(columns[1:])
        rows.append(rng.choice([dict(row), {**row, column: sample_value(column)}]))
    return rows


def _generate_ingestion_log_entry(rng: Random, log_id: int) -> dict:
    return {
        "log_id": log_id,
        "source_name": rng.choice(
            ["ingest_patients"] * 20 + ["load_clinics", "Load_Clinics"]
        ),
        "file_name": "file",
        "rows_ingested": rng.choice([0, 5, None]),
        "ingested_at": rng.choice([*TIMES, None]),
        "status": rng.choice(["success", "failed", "failed", "SUCCESS"]),
    }


def _generate_delivery(rng: Random, feed: Feed, delivery_index: int) -> list[bytes]:
    """Generate up to three files. Cursor values trend upward across deliveries but overlap."""
    bodies = []
    for _ in range(
        rng.choice([1, 1, 2] if feed in REFERENCE_FEEDS else [0, 2, 2, 3, 3])
    ):
        rows = _generate_rows(rng, feed, rng.choice([0, 24, 40]))
        records = [row for row in rows if _is_valid_row(row, feed)]
        for record in records if feed.cursor else []:
            record[feed.cursor] = rng.choice([*TIMES[: 6 + 3 * delivery_index], None])
        if records and rng.random() < 0.08:
            records[-1][feed.key] = rng.choice([None, "k" * 40])
        body = _serialize_records(rng, feed, records)
        bodies.append(body[: len(body) // 2] + b'"' if rng.random() < 0.05 else body)
    if feed is BILLING:
        return bodies
    return [body.decode(errors="ignore").encode() for body in bodies]


def _is_valid_row(row: dict, feed: Feed) -> bool:
    return all(
        (row[field.name] is not None or not field.required)
        and (field.max_length is None or len(row[field.name] or "") <= field.max_length)
        for field in feed.fields
    )


def _serialize_records(rng: Random, feed: Feed, records: list[dict]) -> bytes:
    def format_value(value: object) -> object:
        if value is None or value != value:
            return (
                None if feed.file_format == "json" else rng.choice([None, "NA", "nan"])
            )
        if isinstance(value, date) and feed is BILLING and rng.random() < 0.5:
            return (
                datetime.fromisoformat(str(value)) - datetime(1899, 12, 30)
            ) / timedelta(1)
        if isinstance(value, datetime):
            return value.isoformat(rng.choice("T ")) + rng.choice(["", "Z", "-05:00"])
        return value

    columns = rng.sample(feed.columns, len(feed.columns))
    rows = [[format_value(record[column]) for column in columns] for record in records]
    if feed.file_format == "json":
        objects = [dict(zip(columns, row, strict=True), notes="") for row in rows]
        indent = rng.choice([None, 2])
        return make_json_file(*objects, indent=indent, ensure_ascii=rng.random() < 0.5)
    header = [rng.choice([column, column.upper()]) for column in columns]
    if feed.file_format == "csv":
        return rng.choice([b"", b"\xef\xbb\xbf"]) + make_csv_file(header, *rows)
    return make_workbook_file(
        {"Cover": [["x"]], "Billing": [header, *rows]}, rng.random() < 0.5
    )
