"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenizes and packs its own documents as a stream, so neither texts nor token ids are
shuffled. It holds a bounded number of open sequences and adds each piece to the one it fits most
tightly. When none has space and the limit is reached, the fullest is closed and emitted (Csirik
and Johnson, "Bounded space on-line bin packing: best is better than first", 2001).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from somnolake.llm.batches import split_by_text_bytes
from somnolake.llm.texts import or_empty
from somnolake.llm.tokens import Encoder, default_vocabulary_path

SEQUENCE_SCHEMA = (
    "token_ids binary, "
    "pieces array<struct<doc_id bigint, piece int, start bigint, length bigint, offset bigint>>"
)
TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 16 * 2**20
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A tokenized document, or a chunk of a document that exceeds the sequence capacity."""

    doc_id: int | None
    number: int
    start: int
    length: int
    token_ids: bytes


class OpenBins:
    """Best-fit packer with at most `limit` open bins, indexed by free space using a bitmask."""

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.count = 0
        self.rooms = 0
        self.bins_by_room: dict[int, list[list[Piece]]] = defaultdict(list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, and yield each bin when it closes."""
        for piece in pieces:
            if self.rooms >> piece.length:
                free_space, content = self._take_tightest(piece.length)
            else:
                if self.count == self.limit and piece.length < self.capacity:
                    yield self._take_tightest(0)[1]
                free_space, content = self.capacity, []
            content.append(piece)
            if free_space == piece.length:
                yield content
            else:
                self._put(free_space - piece.length, content)
        while self.count:
            yield self._take_tightest(0)[1]

    def _take_tightest(self, required_space: int) -> tuple[int, list[Piece]]:
        fit_mask = self.rooms >> required_space
        free_space = required_space + (fit_mask & -fit_mask).bit_length() - 1
        content = self.bins_by_room[free_space].pop()
        if not self.bins_by_room[free_space]:
            self.rooms ^= 1 << free_space
        self.count -= 1
        return free_space, content

    def _put(self, free_space: int, content: list[Piece]) -> None:
        self.bins_by_room[free_space].append(content)
        self.rooms |= 1 << free_space
        self.count += 1


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 2048,
) -> DataFrame:
    """Pack documents and return one row per sequence: `sequence_id`, `token_ids` and `pieces`.

    `vocabulary_path` points to a `tokenizers` JSON file, which only needs to exist on the caller's
    machine. `token_ids` are unpadded little-endian uint32 values. `eos_token_id` is appended to
    every document, so a null or empty text yields only that token. Only documents longer than
    `capacity` are split: any remainder comes first, followed by full-length pieces. Every row is
    packed, even with a null or duplicate `doc_id`; other columns are ignored. Empty input produces
    no sequences. Which pieces share a sequence depends on the input partitioning.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    tokenizer_json = Path(vocabulary_path or default_vocabulary_path()).read_text(
        encoding="utf-8"
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(batches, tokenizer_json, capacity, eos_token_id)
        sequences = map(_build_sequence, OpenBins(capacity, open_bins).pack(pieces))
        while sequence_batch := list(islice(sequences, SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(sequence_batch, schema)

    text = F.make_valid_utf8(or_empty("text")).cast("binary")
    return (
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
        .select(
            F.monotonically_increasing_id().alias("sequence_id"), "token_ids", "pieces"
        )
    )


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with its position, `token_ids` and their checksum."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    start_byte = (F.col("offset") * bytes_per_token + 1).cast("int")
    num_bytes = (F.col("length") * bytes_per_token).cast("int")
    token_ids = F.substring("token_ids", start_byte, num_bytes)
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "sequence_id",
        "offset",
        token_ids.alias("token_ids"),
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    capacity: int,
    eos_token_id: int,
) -> Iterator[Piece]:
    """Tokenize documents and yield their pieces, longest first per batch for tighter packing."""
    encoder = None
    for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(tokenizer_json)
        encoded = encoder.encode(batch["text"].to_pylist())
        pieces = [
            piece
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            )
            for piece in _cut(
                doc_id,
                np.append(token_ids, TOKEN_ID_DTYPE.type(eos_token_id)),
                capacity,
            )
        ]
        # Release the encoder's buffers, or Arrow would hold them for the life of the Spark worker.
        del encoded
        pa.default_memory_pool().release_unused()
        yield from sorted(pieces, key=attrgetter("length"), reverse=True)


def _cut(doc_id: int | None, token_ids: np.ndarray, capacity: int) -> Iterator[Piece]:
    for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
        start = max(0, end - capacity)
        yield Piece(
            doc_id,
            piece_index,
            start,
            end - start,
            token_ids[start:end].astype(TOKEN_ID_DTYPE).tobytes(),
        )


def _build_sequence(content: list[Piece]) -> dict:
    pieces, offset = [], 0
    for piece in content:
        pieces.append((piece.doc_id, piece.number, piece.start, piece.length, offset))
        offset += piece.length
    return {
        "token_ids": b"".join(piece.token_ids for piece in content),
        "pieces": pieces,
    }
