"""Brute-force reference implementation of the load rules, one file and delivery at a time."""

from __future__ import annotations

import csv
import io
import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import product
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from somnolake.feeds import CLINICIANS, CLINICS, FEEDS, Feed, Field
from somnolake.sources.extracts import extract_path

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}
PARSE_ERROR_BY_FORMAT = {
    "csv": "unmatched_quote",
    "json": "not_json",
    "xlsx": "unreadable_workbook",
}


@dataclass
class LoadResult:
    """Raw tables, files with their `good` flag and `rows` count, and accepted full refreshes."""

    tables: dict[str, list[dict]] = field(default_factory=lambda: defaultdict(list))
    files: list[dict] = field(default_factory=list)
    refreshes: dict[str, dict[datetime, list]] = field(
        default_factory=lambda: defaultdict(dict)
    )


def read_delivered_files(data_dir: str) -> list[dict]:
    text_files = pq.read_table(extract_path(data_dir, "extract_files")).to_pylist()
    workbooks = pq.read_table(extract_path(data_dir, "billing_workbooks")).to_pylist()
    return [{**file, "body": file["body"].encode()} for file in text_files] + [
        {**file, "feed": "billing"} for file in workbooks
    ]


def load_files_sequentially(data_dir: str) -> LoadResult:
    result = LoadResult(files=read_delivered_files(data_dir))
    for delivered_at in sorted({file["delivered_at"] for file in result.files}):
        delivery = [
            file for file in result.files if file["delivered_at"] == delivered_at
        ]
        for file in delivery:
            file["records"] = parse(file, FEEDS[file["feed"]])
            file["good"] = file["records"] is not None
        for feed in FEEDS.values():
            files = [file for file in delivery if file["feed"] == feed.name]
            batch = [record for file in files for record in file["records"] or []]
            if feed.cursor:
                cursors = [row[feed.cursor] for row in result.tables[feed.name]]
                if watermark := max(filter(None, cursors), default=None):
                    batch = [
                        row
                        for row in batch
                        if row[feed.cursor] and row[feed.cursor] > watermark
                    ]
                result.tables[feed.name] += batch
            else:
                required_feeds = (
                    {feed.name, CLINICS.name} if feed is CLINICIANS else {feed.name}
                )
                if not all(
                    file["good"] for file in delivery if file["feed"] in required_feeds
                ):
                    batch = []
                if batch:
                    result.tables[feed.name] = result.refreshes[feed.name][
                        delivered_at
                    ] = batch
            for file in files:
                file["rows"] = sum(row["file_id"] == file["file_id"] for row in batch)
    return result


def parse(file: dict, feed: Feed) -> list[dict] | None:
    """Parse a file into typed records tagged with its `file_id`, or return None if invalid."""
    try:
        if feed.file_format == "json":
            records = json.loads(file["body"])
            if not isinstance(records, list):
                return None
        else:
            read_rows = (
                _read_csv_rows if feed.file_format == "csv" else _read_sheet_rows
            )
            header, *rows = read_rows(file["body"])
            names = [name.lower() for name in header]
            if not set(names) <= set(feed.columns):
                return None
            pairs = [zip(names, row, strict=True) for row in rows]
            records = [{k: v for k, v in row if v not in NULL_TOKENS} for row in pairs]
        typed = [
            {f.name: _cast_value(record.get(f.name), f) for f in feed.fields}
            for record in records
        ]
        return [{**record, "file_id": file["file_id"]} for record in typed]
    except (ValueError, KeyError, csv.Error, BadZipFile):
        return None


def find_validation_errors(file: dict, feed: Feed) -> Iterator[tuple]:
    """Yield (record number, column, rule) for each validation error in a file."""
    records, rows = [], []
    try:
        if feed.file_format == "json":
            if not isinstance(objects := json.loads(file["body"]), list):
                raise ValueError
            records = list(enumerate(objects, start=1))
        else:
            for row in (
                _read_csv_rows if feed.file_format == "csv" else _read_sheet_rows
            )(file["body"]):
                rows.append(row)
    except (ValueError, KeyError, csv.Error, BadZipFile):
        yield None, None, PARSE_ERROR_BY_FORMAT[feed.file_format]

    if rows or feed.file_format == "csv":
        names = [name.lower() for name in (rows or [[]])[0]]
        if not set(names) & set(feed.columns):
            yield None, None, "no_header"
            return
        yield from (
            (None, name, "unknown_column") for name in set(names) - set(feed.columns)
        )
        for record_number, row in enumerate(rows[1:], start=1):
            if len(row) == len(names):
                pairs = zip(names, row, strict=True)
                records.append(
                    (record_number, {k: v for k, v in pairs if v not in NULL_TOKENS})
                )
            else:
                yield record_number, None, "field_count"

    for (record_number, record), column in product(records, feed.fields):
        value = record.get(column.name)
        try:
            _cast_value(value, column)
        except (ValueError, KeyError):
            rule = "too_long" if column.type == "string" else "invalid"
            yield record_number, column.name, "required" if value is None else rule


def _cast_value(value: object, column: Field) -> object:
    if value is None:
        if column.required:
            raise ValueError(f"{column.name} is missing")
        return None
    if isinstance(value, float) and column.type in ("date", "timestamp_ntz"):
        timestamp = datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
        return timestamp.date() if column.type == "date" else timestamp
    if column.type == "string" and len(value) > column.max_length:
        raise ValueError(f"{column.name} is too long")
    return {
        "string": str,
        "bigint": int,
        "double": float,
        "boolean": {"True": True, "False": False}.__getitem__,
        "date": date.fromisoformat,
        "timestamp_ntz": lambda text: datetime.fromisoformat(text).replace(tzinfo=None),
    }[column.type](value)


def _read_csv_rows(body: bytes) -> Iterator[list]:
    return csv.reader(io.StringIO(body.decode("utf-8-sig"), newline=""), strict=True)


def _read_sheet_rows(body: bytes) -> list[list]:
    archive = ZipFile(io.BytesIO(body))

    def find_all(part: str, tag: str) -> list[ElementTree.Element]:
        return ElementTree.fromstring(archive.read(f"xl/{part}")).findall(
            f".//{{*}}{tag}"
        )

    rels = {
        x.get("Id"): x.get("Target")
        for x in find_all("_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {
        x.get("name"): list(x.attrib.values())[-1]
        for x in find_all("workbook.xml", "sheet")
    }
    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        ["".join(x.itertext()) for x in find_all("sharedStrings.xml", "si")]
        if has_shared
        else []
    )

    def parse_cell(cell: ElementTree.Element) -> object:
        text = "".join(cell.itertext())
        if cell.get("t") == "s":
            return shared_strings[int(text)]
        return text if cell.get("t") else float(text)

    rows = [
        {c.get("r")[0]: parse_cell(c) for c in row}
        for row in find_all(rels[sheets["Billing"]], "row")
    ]
    return [[row.get(letter, "") for letter in rows[0]] for row in rows]
