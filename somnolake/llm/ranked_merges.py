"""A fast path for encoding short, ordinary words with a byte-level BPE tokenizer.

`tiktoken` merges the adjacent pair whose concatenated bytes have the lowest id, and does not track
offsets. This matches the tokenizer's merge order if ids increase with merge rank and every token
encodes to itself: an adjacent pair that forms a token must then be the pair it was merged from.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise

from tiktoken import Encoding
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes its vocabulary stores without remapping.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
PLACEHOLDER_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - PRINTABLE_BYTES), start=256)
)

# Regex engines classify Latin, Greek and Cyrillic consistently across Unicode versions.
FIRST_UNSTABLE_CHARACTER = "Ԁ"
# Rank-based merging is quadratic in word length.
MAX_FAST_PATH_LENGTH = 64


def build_word_encoder(
    tokenizer: Tokenizer, config: dict
) -> Callable[[str], list[int]]:
    """Build a text-to-token-ids function from a byte-level BPE tokenizer and its parsed config."""

    def encode_with_tokenizer(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    ranks = _build_merge_ranks(tokenizer, config["model"])
    if ranks is None:
        return encode_with_tokenizer
    fast_encoder = Encoding(
        "words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    added_token_prefixes = re.escape(
        "".join(token["content"][0] for token in config["added_tokens"])
    )
    safe_char_class = f"[^{added_token_prefixes}{FIRST_UNSTABLE_CHARACTER}-\U0010ffff]"
    can_use_fast_path = re.compile(
        f"{safe_char_class}{{1,{MAX_FAST_PATH_LENGTH}}}"
    ).fullmatch
    return lambda text: (
        fast_encoder.encode_ordinary(text)
        if can_use_fast_path(text)
        else encode_with_tokenizer(text)
    )


def _build_merge_ranks(tokenizer: Tokenizer, model: dict) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if merging by id could change the output."""
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids_follow_merge_order = all(
        vocab[left] < vocab[right] for left, right in pairwise(merged_tokens)
    )
    if model.get("ignore_merges") or not ids_follow_merge_order:
        return None
    if any(len(tokens) > 1 for tokens in map(tokenizer.model.tokenize, merged_tokens)):
        return None
    tokens = [*(token for token in vocab if len(token) == 1), *merged_tokens]
    return {
        token.translate(PLACEHOLDER_TO_BYTE).encode("latin-1"): vocab[token]
        for token in tokens
    }
