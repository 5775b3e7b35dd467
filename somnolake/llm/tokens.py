"""Encode texts to token ids using a `tokenizers` vocabulary file.

A byte-level BPE tokenizer encodes each word independently, and most words in a corpus recur. Each
batch is therefore split at guaranteed token boundaries, each distinct part is encoded once, and the
ids are reassembled in order. The result is identical to encoding the full texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from somnolake.llm.ranked_merges import build_word_encoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The UTF-8 lead byte of every character that Unicode or a regex engine treats as whitespace.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# After a letter, these bytes always start a new token.
WORD_END_BYTES = b".,\n"
PARTS_PER_BATCH = 1024
BYTES_SEARCHED_AT_ONCE = 2**18


def default_vocabulary_path() -> str:
    """Return the path of the default byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"pass the path of a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / DEFAULT_VOCABULARY)


class Encoder:
    """Encodes batches of texts with a tokenizer loaded from a JSON string."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_token_lead_bytes = bytes(
            token["content"].encode()[0] for token in config["added_tokens"]
        )
        self.opens_word = ~_byte_mask(WHITESPACE_LEAD_BYTES + added_token_lead_bytes)
        self.by_parts = _can_encode_words_independently(config)
        self.encode_part = (
            build_word_encoder(self.tokenizer, config) if self.by_parts else None
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        if not (self.by_parts and any(texts)):
            decoded_texts = [text.decode() for text in texts]
            encodings = self.tokenizer.encode_batch_fast(
                decoded_texts, add_special_tokens=False
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]

        parts, part_offsets = self._cut(texts)
        ids = self._encode_parts(parts.dictionary)
        indices = parts.indices
        return [
            ids.take(indices[start:stop]).values.to_numpy()
            for start, stop in pairwise(part_offsets)
        ]

    def _cut(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded parts of all texts and the offsets delimiting each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        for start in range(0, len(data), BYTES_SEARCHED_AT_ONCE):
            self._mark_edges(
                data[start : start + BYTES_SEARCHED_AT_ONCE + 1], is_boundary[start:]
            )
        boundaries = np.flatnonzero(is_boundary)
        del is_boundary
        parts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return parts.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _mark_edges(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Mark boundaries before a word's leading space and after a word's last letter."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[self.opens_word[data[spaces + 1]]]] = True
        is_letter = _byte_mask(ascii_letters.encode())
        for delimiter in WORD_END_BYTES:
            prev_positions = np.flatnonzero(data[1:] == delimiter)
            is_boundary[prev_positions[is_letter[data[prev_positions]]] + 1] = True

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Return a list of token ids for each part."""
        starts = range(0, len(parts), PARTS_PER_BATCH)
        batches = (
            parts[start : start + PARTS_PER_BATCH].to_pylist() for start in starts
        )
        list_type = pa.large_list(pa.uint32())
        return pa.concat_arrays(
            [pa.array(map(self.encode_part, batch), list_type) for batch in batches]
        )


def _can_encode_words_independently(config: dict) -> bool:
    """Check that the tokenizer is plain byte-level BPE and no added token spans a split boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or set(token["content"].encode()) & set(b" " + WORD_END_BYTES)
            for token in config["added_tokens"]
        )
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
