"""Builders for synthetic CSV, JSON and Excel files and extract tables."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from somnolake.operators.frames import literal_frame
from somnolake.sources.extracts import EXTRACT_SCHEMAS, extract_path
from somnolake.sources.landing import LANDING_SCHEMA

SHEET_XMLNS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK_XMLNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_XMLNS = "http://schemas.openxmlformats.org/package/2006/relationships"

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_csv_file(*rows: Sequence, newline: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=newline).writerows(rows)
    return buffer.getvalue().encode()


def make_json_file(*records: Mapping, **json_options) -> bytes:
    return json.dumps(records, default=str, **json_options).encode()


def make_workbook_file(
    sheets: Mapping[str, Sequence[Sequence] | str], shared: bool = True
) -> bytes:
    """Build an .xlsx file from sheets given as rows (None is a blank cell) or as raw XML."""
    shared_strings: dict[str, int] = {}

    def render_cell(ref: str, value: object) -> str:
        if isinstance(value, int | float):
            return f'<c r="{ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(str(value))}</t>'
        if shared:
            return f'<c r="{ref}" t="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is>{text}</is></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        non_null = [
            (chr(65 + i), value) for i, value in enumerate(values) if value is not None
        ]
        cells = "".join(
            render_cell(f"{letter}{row_number}", value) for letter, value in non_null
        )
        return f'<row r="{row_number}">{cells}</row>'

    parts, sheets_xml, rels_xml = {}, "", ""
    for index, (name, rows) in enumerate(sheets.items()):
        data = (
            rows
            if isinstance(rows, str)
            else "".join(map(render_row, range(1, 10**6), rows))
        )
        parts[f"worksheets/part{index}.xml"] = (
            "worksheet",
            f"<sheetData>{data}</sheetData>",
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="link{index}"/>'
    if shared:
        parts["sharedStrings.xml"] = (
            "sst",
            "".join(f"<si>{text}</si>" for text in shared_strings),
        )
    for index, (target, (tag, _)) in enumerate(parts.items()):
        rel_type = "sharedStrings" if tag == "sst" else tag
        rels_xml += f'<Relationship Id="link{index}" Type="{LINK_XMLNS}/{rel_type}" Target="{target}"/>'
    parts["workbook.xml"] = ("workbook", f"<sheets>{sheets_xml}</sheets>")
    parts["_rels/workbook.xml.rels"] = ("Relationships", rels_xml)

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for target, (tag, xml) in parts.items():
            xmlns = PACKAGE_XMLNS if tag == "Relationships" else SHEET_XMLNS
            document = f'<{tag} xmlns="{xmlns}" xmlns:r="{LINK_XMLNS}">{xml}</{tag}>'
            archive.writestr(f"xl/{target}", document)
    return buffer.getvalue()


def make_landing_df(spark: SparkSession, *files: tuple[str, int, bytes]) -> DataFrame:
    """Build a landing DataFrame from (feed, January 2025 day, body) tuples, numbered from 1."""
    rows = [
        (file_id, feed, f"{feed}_{file_id}", datetime(2025, 1, day), body)
        for file_id, (feed, day, body) in enumerate(files, start=1)
    ]
    return literal_frame(spark, rows, LANDING_SCHEMA)


def make_arrow_table(table: str, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an extract's schema. Omitted columns are null, except `received_at`."""
    columns = [column.split() for column in EXTRACT_SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    rows = [{"received_at": datetime(2024, 1, 1), **record} for record in records]
    return pa.Table.from_pylist(rows, schema)


def extract_of(spark: SparkSession, table: str, *records: Mapping) -> DataFrame:
    rows = [tuple(row.values()) for row in make_arrow_table(table, records).to_pylist()]
    return literal_frame(spark, rows, EXTRACT_SCHEMAS[table])


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every extract table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in EXTRACT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            extract_path(str(folder), table),
        )
    return str(folder)
