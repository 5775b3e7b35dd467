"""Split a large CSV or JSON file into chunks of complete records inside a Spark task.

The input is a sequence of fragments, split at every possible record delimiter. Fragments are
rejoined where the delimiter was inside quotes. No validation happens here: a malformed file yields
a malformed chunk. This module is shipped with the task and must not import from this package.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa

RECORDS_PER_PIECE = 10_000
FILE_CHUNK_SCHEMA = "uri string, records_before int, body binary"
RECORD_DELIMITERS = {"csv": b"\n", "json": b"}"}

# Match text that starts outside quotes and ends inside them.
UNCLOSED_QUOTE_PATTERNS = {
    "csv": rb'(?:(?:"(?:[^"]++|"")*+"|(?!")[^,\r]*+)[,\r])*+"(?:[^"]++|"")*+',
    "json": rb'(?:[^"]++|"(?:[^"\\]++|\\.)*+")*+"(?:[^"\\]++|\\.)*+',
}
# A quote still open past this size is treated as unterminated; no feed has values nearly this long.
MAX_RECORD_BYTES = 64 * 2**20
OBJECT_SEPARATOR_PATTERN = rb"[ \t\r\n]*+(?:,(?=[ \t\r\n]*+\{)|(?=\]))"


def file_pieces(
    batches: Iterable[pa.RecordBatch], file_format: str
) -> Iterator[pa.RecordBatch]:
    """Combine the ordered `fragment` rows of each `uri` into chunks. Used with `mapInArrow`."""
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    iter_chunks = _iter_csv_chunks if file_format == "csv" else _iter_json_chunks
    for uri, fragments in groupby(rows, itemgetter(0)):
        for offset, body in iter_chunks(
            _reassemble_records(map(itemgetter(1), fragments), file_format)
        ):
            offset_array = pa.array([offset], pa.int32())
            yield pa.record_batch(
                {"uri": [uri], "records_before": offset_array, "body": [body]}
            )


def _reassemble_records(
    fragments: Iterable[bytes], file_format: str
) -> Iterator[bytes]:
    match_unclosed_quote = re.compile(UNCLOSED_QUOTE_PATTERNS[file_format]).fullmatch
    pending, pending_bytes = [], 0
    for fragment in fragments:
        in_quotes = match_unclosed_quote(b'"' + fragment if pending else fragment)
        pending.append(fragment)
        pending_bytes += len(fragment) + 1
        if not in_quotes or pending_bytes > MAX_RECORD_BYTES:
            yield RECORD_DELIMITERS[file_format].join(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield RECORD_DELIMITERS[file_format].join(pending)


def _batch_records(records: Iterator[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (record offset, batch) pairs. Empty input yields one empty batch."""
    offset = 0
    while (batch := list(islice(records, RECORDS_PER_PIECE))) or not offset:
        yield offset, batch
        offset += RECORDS_PER_PIECE


def _iter_csv_chunks(lines: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    records = (line for line in lines if line.strip(b"\r"))
    header = next(records, b"")
    for offset, batch in _batch_records(records):
        yield offset, b"\n".join([header, *batch])


def _iter_json_chunks(objects: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    for (offset, batch), next_batch in pairwise(chain(_batch_records(objects), [None])):
        body = b"}".join([*batch, b"]"] if next_batch else batch)
        if offset:
            separator = re.match(OBJECT_SEPARATOR_PATTERN, body)
            body = b"[" + body[separator.end() :] if separator else b"}" + body
        yield offset, body
