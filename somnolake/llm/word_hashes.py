"""Rolling hashes of word spans in a batch of texts, and the MinHash LSH bands built from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

HASH_BASE = 0x9E3779B97F4A7C15


class Banding(NamedTuple):
    """LSH parameters: a MinHash signature of `bands` bands with `rows` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


class Words:
    """The concatenated words of a batch of UTF-8 texts, with ASCII letters lowercased.

    For each word, `text` and `line` hold its text and line index, and `start` and `end` its byte
    offsets within its text. Word spans are half-open ranges of word indices.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = b"\n".join([*texts, b""])
        raw = np.frombuffer(data, np.uint8)
        in_word = (raw != ord(" ")) & ((raw < ord("\t")) | (raw > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.count = len(starts)
        self.text = _part_numbers(starts, text_starts[1:])
        self.line = _part_numbers(starts, np.flatnonzero(raw == ord("\n")))
        self.start = (starts - text_starts[self.text]).astype(np.int32)
        self.end = (ends - text_starts[self.text]).astype(np.int32)

        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, data.lower().split()), np.uint64
        )
        self._sums = np.append(
            np.uint64(0), np.cumsum(hashes * _powers(HASH_BASE, self.count))
        )
        self._unshift = _powers(pow(HASH_BASE, -1, 2**64), self.count)

    def digests(
        self, start: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent polynomial hash of each span."""
        return _mix_hash_bits(
            (self._sums[stop] - self._sums[start]) * self._unshift[start]
        )

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window of `width` words, including those crossing text boundaries."""
        count = max(0, self.count - width + 1)
        return self.digests(slice(0, count), slice(width, width + count))

    def runs(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word spans covered by consecutive windows of one text with equal `values`."""
        valid = np.flatnonzero(
            self.text[: len(values)] == self.text[width - 1 :][: len(values)]
        )
        value, text = values[valid], self.text[valid]
        changes = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        if not len(valid):
            return valid, valid
        return valid[np.append(True, changes)], valid[np.append(changes, True)] + width

    def minhash_bands(
        self, start: np.ndarray, stop: np.ndarray, shingle_size: int, banding: Banding
    ) -> np.ndarray:
        """Return one row of band hashes per span. Spans must be sorted and non-overlapping."""
        shingles = np.append(self.windows(shingle_size), np.uint64(0)).astype(np.uint32)
        boundaries = np.column_stack([start, stop - shingle_size + 1]).ravel()
        seeds = _mix_hash_bits(
            _powers(HASH_BASE, banding.bands * banding.rows)
        ).reshape(banding)
        bands = np.empty((len(start), banding.bands), np.uint64)
        for band, row_seeds in enumerate(seeds):
            digest = np.full(len(start), row_seeds[0])
            for seed in row_seeds.tolist():
                permuted = (shingles ^ np.uint32(seed >> 32)) * np.uint32(
                    seed % 2**32 | 1
                )
                digest = _mix_hash_bits(
                    digest + np.minimum.reduceat(permuted, boundaries)[::2]
                )
            bands[:, band] = digest
        return bands


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _part_numbers(positions: np.ndarray, part_ends: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.searchsorted(positions, part_ends), prepend=0)
    return np.repeat(np.arange(len(sizes)), sizes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(HASH_BASE)
    return values ^ (values >> np.uint64(32))
