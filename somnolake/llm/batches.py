"""Split Arrow batches to limit how much text a task processes at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` of non-null `text`, not counting each slice's last row."""
    for batch in batches:
        sizes = compute.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
