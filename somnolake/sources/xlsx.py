"""Extract the cell text of one worksheet from .xlsx files inside a Spark task.

Spark cannot open zip archives, so this step runs in Python. It does no column mapping or type
casting. This module is shipped with the task and must not import from this package.
"""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from io import BytesIO
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

ROWS_PER_CHUNK = 2000
CHUNK_SCHEMA = (
    "header array<string>, rows array<array<string>>, rows_before int, problem string"
)
CHUNK_FIELDS = [
    ("header", pa.list_(pa.string())),
    ("rows", pa.list_(pa.list_(pa.string()))),
    ("rows_before", pa.int32()),
    ("problem", pa.string()),
]

# Exceptions the standard library raises for a corrupt, encrypted or incomplete workbook.
WORKBOOK_READ_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)
ESCAPED_CHARACTER_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")
MAX_COLUMNS = 16_384
BLOCK_BYTES = 16_384


def sheet_chunks(
    batches: Iterable[pa.RecordBatch], sheet: str
) -> Iterator[pa.RecordBatch]:
    """Replace each file's `body` with one or more chunks of rows. Used with `mapInArrow`."""
    for batch in batches:
        metadata = batch.drop_columns("body")
        schema = pa.schema([*metadata.schema, *CHUNK_FIELDS])
        for file_metadata, body in zip(
            metadata.to_pylist(), batch["body"], strict=True
        ):
            for chunk in _iter_chunks(body.as_py(), sheet):
                yield pa.RecordBatch.from_pylist([file_metadata | chunk], schema)


def iter_sheet_rows(workbook: bytes, sheet: str) -> Iterator[list[str]]:
    """Yield the sheet's non-blank rows, without trailing empty cells."""
    with ZipFile(BytesIO(workbook)) as archive:
        sheet_part, shared_parts = _find_parts(archive, sheet)
        shared = [
            _string_item_text(item)
            for part in shared_parts
            for item in _iter_children(archive, part, "sst")
        ]
        get_position = cache(_column_position)
        for row in _iter_children(archive, sheet_part, "sheetData"):
            cell_values = {}
            position = -1
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                position = get_position(letters) if letters else position + 1
                if text := _cell_text(cell, shared):
                    cell_values[position] = text
            if cell_values:
                yield [
                    cell_values.get(position, "")
                    for position in range(max(cell_values) + 1)
                ]


def _iter_chunks(workbook: bytes | None, sheet: str) -> Iterator[dict]:
    try:
        if workbook is None:
            raise ValueError("it is too large to open")
        rows = iter_sheet_rows(workbook, sheet)
        header, offset = next(rows, []), 0
        while chunk := list(islice(rows, ROWS_PER_CHUNK)):
            yield {"header": header, "rows": chunk, "rows_before": offset}
            offset += len(chunk)
        if not offset:
            yield {"header": header}
    except WORKBOOK_READ_ERRORS as error:
        yield {"problem": f"the workbook cannot be read: {error}"}


def _find_parts(archive: ZipFile, sheet: str) -> tuple[str, list[str]]:
    """The archive members that hold the named sheet and the shared strings."""
    parts_by_id, shared_parts = {}, []
    for rel in _iter_children(archive, "xl/_rels/workbook.xml.rels", "Relationships"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.get("Id")] = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared_parts.append(part)
    for entry in _iter_children(archive, "xl/workbook.xml", "sheets"):
        if entry.get("name") == sheet:
            rel_ids = [value for name, value in entry.items() if name.endswith("}id")]
            return parts_by_id[rel_ids[0]], shared_parts
    raise LookupError(f"no sheet is named {sheet}")


def _iter_children(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the children of the element in `part` with local name `tag`, freeing them after use.

    The tree is built block by block, which is much faster than `iterparse`'s per-element events.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    xpath = f".//{{*}}{tag}"
    with archive.open(part) as stream:
        while block := stream.read(BLOCK_BYTES):
            parser.feed(block)
            if (parent := document.find(xpath)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{xpath}/*")


def _column_position(letters: str) -> int:
    column_number = reduce(
        lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0
    )
    if not 0 <= column_number <= MAX_COLUMNS:
        raise ValueError("a cell lies outside the sheet")
    return column_number - 1


def _cell_text(cell: Element, shared: list[str]) -> str:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared[int(child.text)]
            return str(child.text == "1") if cell_type == "b" else child.text
        if child.tag.endswith("}is"):
            return _string_item_text(child)
    return ""


def _string_item_text(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t") and child.text:
            text += _unescape(child.text) if "_x" in child.text else child.text
        elif child.tag.endswith("}r"):
            text += _string_item_text(child)
    return text


def _unescape(text: str) -> str:
    return ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
