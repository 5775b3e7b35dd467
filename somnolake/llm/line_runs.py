"""Hash runs of consecutive lines, used as join keys to match documents that share a block.

For each line, take the shortest run long enough to be a block that starts there, and the shortest
that ends there. Every longer block is covered by such runs inside it, and pairs of adjacent lines
cover its blank lines. Two documents that share a block therefore share a run covering each of its
lines, regardless of how frequent the individual lines are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS_SCHEMA = (
    "document struct<id bigint, digest bigint>, line_count int, run bigint, is_block boolean, "
    "low int, high int, start int, end int"
)
DOCUMENTS_PER_BATCH = 256


def hash_line_runs(outlines: DataFrame, min_block_chars: int) -> DataFrame:
    """Return a `run` hash for each run of the outlines' `lines`, including each whole outline.

    A run spans positions `low` to `high` in an outline of `line_count` lines, and lines `start` to
    `end` (exclusive) in the text. Runs too short to be removed have `is_block` false; they are
    emitted because they may match another document in full.
    """
    total_chars = F.aggregate("lines.chars", F.lit(0), lambda acc, x: acc + x)
    short_docs = outlines.filter(total_chars.between(1, min_block_chars - 1)).select(
        F.array_size("lines")
    )
    short_line_counts = [count for (count,) in short_docs.distinct().collect()]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), DOCUMENTS_PER_BATCH):
                yield _build_runs_batch(
                    batch.slice(offset, DOCUMENTS_PER_BATCH),
                    min_block_chars,
                    short_line_counts,
                )

    return outlines.mapInArrow(hash_batches, RUNS_SCHEMA)


def _build_runs_batch(
    outlines: pa.RecordBatch, min_block_chars: int, short_line_counts: Sequence[int]
) -> pa.RecordBatch:
    lines = outlines["lines"].flatten()
    line_counts = outlines["lines"].value_lengths().to_numpy()
    line_numbers, hashes, char_counts = (
        lines.field(name).to_numpy() for name in ("number", "hash", "chars")
    )
    line_to_doc = np.repeat(np.arange(len(line_counts)), line_counts)
    doc_ends = np.cumsum(line_counts)
    positions = np.arange(len(lines))
    char_offsets = np.append(0, np.cumsum(char_counts))

    pair_starts = np.flatnonzero(
        char_offsets[2:] - char_offsets[:-2] >= min_block_chars
    )
    run_bounds = [
        (doc_ends - line_counts, doc_ends),
        (
            positions,
            np.maximum(
                np.searchsorted(char_offsets, char_offsets[:-1] + min_block_chars),
                positions + 1,
            ),
        ),
        (
            np.searchsorted(char_offsets, char_offsets[1:] - min_block_chars, "right")
            - 1,
            positions + 1,
        ),
        (pair_starts, pair_starts + 2),
    ]
    for count in short_line_counts:
        short_starts = np.flatnonzero(
            char_offsets[count:] - char_offsets[:-count] < min_block_chars
        )
        run_bounds.append((short_starts, short_starts + count))
    starts, stops = np.hstack(run_bounds)
    in_bounds = (starts >= 0) & (starts < stops) & (stops <= len(lines))
    starts, stops = np.divmod(
        np.unique(starts[in_bounds] * len(char_offsets) + stops[in_bounds]),
        len(char_offsets),
    )
    in_same_doc = line_to_doc[starts] == line_to_doc[stops - 1]
    starts, stops = starts[in_same_doc], stops[in_same_doc]

    doc_indices = line_to_doc[starts]
    digests = (
        xxhash.xxh64_intdigest(hashes[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    )
    return pa.record_batch(
        {
            "document": outlines["document"].take(doc_indices),
            "line_count": line_counts[doc_indices],
            "run": np.fromiter(digests, np.uint64).view(np.int64),
            "is_block": (char_offsets[stops] - char_offsets[starts] >= min_block_chars)
            | (stops - starts == line_counts[doc_indices]),
            "low": (starts - (doc_ends - line_counts)[doc_indices]).astype(np.int32),
            "high": (stops - 1 - (doc_ends - line_counts)[doc_indices]).astype(
                np.int32
            ),
            "start": line_numbers[starts],
            "end": line_numbers[stops - 1] + 1,
        }
    )
