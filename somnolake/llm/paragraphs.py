"""Split texts into units for passage deduplication and compute their MinHash bands.

A *paragraph* is a line of the text. It has a banded MinHash signature of its word shingles.

Paragraph matching misses passages pasted into the middle of an otherwise different paragraph, so
texts are also split into content-defined chunks, called *stretches*. A stretch is a run of
consecutive windows of `min_words` words with the same MinHash, which is its only band. Identical
windows therefore always fall in colliding stretches, regardless of line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm.batches import split_by_text_bytes
from somnolake.llm.texts import document_key
from somnolake.llm.word_hashes import Banding, Words, sliding_minimum

LOCATION_SCHEMA = "document struct<id bigint, digest bigint>, start int, end int"
TEXT_BYTES_PER_BATCH = 2**19

# Shingles are a third of the window length: long enough to be rare, yet the MinHash changes slowly.
SHINGLES_PER_WINDOW_LENGTH = 3


def extract_text_units(
    docs: DataFrame, min_words: int, shingle_words: int, banding: Banding
) -> DataFrame:
    """Extract each text's content-defined chunks and its paragraphs of at least `min_words` words.

    Each row has `document`, the `start` and `end` byte offsets, `is_paragraph`, a digest of its
    words as `unit`, and `bands`.
    """

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_BATCH):
            words = Words(batch["text"].to_pylist())

            starts, stops = words.runs(words.line, 1)
            starts, stops = (
                bounds[stops - starts >= min_words] for bounds in (starts, stops)
            )
            bands = words.minhash_bands(starts, stops, shingle_words, banding)
            yield _build_units_batch(
                batch, words, starts, stops, bands, is_paragraph=True
            )

            shingle_length = max(1, min_words // SHINGLES_PER_WINDOW_LENGTH)
            minhashes = sliding_minimum(
                words.windows(shingle_length), min_words - shingle_length + 1
            )
            starts, stops = words.runs(minhashes, min_words)
            yield _build_units_batch(
                batch, words, starts, stops, minhashes[starts, None], is_paragraph=False
            )

    return (
        docs.filter("text <> ''")
        .select(document_key().alias("document"), F.col("text").cast("binary"))
        .mapInArrow(
            extract_units,
            f"{LOCATION_SCHEMA}, is_paragraph boolean, unit bigint, bands array<bigint>",
        )
    )


def hash_word_windows(passages: DataFrame, window_size: int) -> DataFrame:
    """Return the location and `digest` of every window of `window_size` words in each `quote`.

    Locations are offset by the passage's `start`, and `stretch` is the passage's `unit`.
    Consecutive identical windows, such as those of one repeated word, collapse into one row.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches, TEXT_BYTES_PER_BATCH):
            words = Words(batch["text"].to_pylist())
            digests = words.windows(window_size)
            starts, stops = words.runs(digests, window_size)
            offsets = batch["start"].to_numpy()[words.text[starts]]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(words.text[starts]),
                    "start": words.start[starts] + offsets,
                    "end": words.end[stops - 1] + offsets,
                    "digest": digests[starts].view(np.int64),
                    "stretch": batch["unit"].take(words.text[starts]),
                }
            )

    texts = passages.select("document", "start", "unit", F.col("quote").alias("text"))
    return texts.mapInArrow(
        hash_windows, f"{LOCATION_SCHEMA}, digest bigint, stretch bigint"
    )


def _build_units_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    bands: np.ndarray,
    is_paragraph: bool,
) -> pa.RecordBatch:
    band_offsets = np.arange(len(starts) + 1, dtype=np.int32) * bands.shape[1]
    return pa.record_batch(
        {
            "document": batch["document"].take(words.text[starts]),
            "start": words.start[starts],
            "end": words.end[stops - 1],
            "is_paragraph": np.full(len(starts), is_paragraph),
            "unit": words.digests(starts, stops).view(np.int64) ^ is_paragraph,
            "bands": pa.ListArray.from_arrays(
                band_offsets, bands.ravel().view(np.int64)
            ),
        }
    )
