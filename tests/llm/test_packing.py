"""Tests that packed sequences contain every token exactly once and need little padding."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from somnolake.llm import queries, ranked_merges, tokens
from somnolake.llm.packing import OpenBins, Piece, pack_documents, explode_packed_pieces
from somnolake.llm.tokens import Encoder, default_vocabulary_path
from tests.llm.support import documents, generate_text
from tests.support.plans import get_physical_plan

FRAGMENTS = [
    *"ab'sZ1.,!<| \n\t\r\x1c\x85\xa0\u2003\u3000é語😴",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(
        Path(default_vocabulary_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        get_token_ids(encoder.tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("step", [1, 2, 7])
def test_token_ids_are_independent_of_search_window_size(encoder, monkeypatch, step):
    monkeypatch.setattr(tokens, "BYTES_SEARCHED_AT_ONCE", step)
    texts = [
        "".join(random.Random(size).choices(FRAGMENTS, k=size))
        for size in (900, 0, 1, 400)
    ]
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        get_token_ids(encoder.tokenizer, text) for text in texts
    ]


def test_encoder_matches_tokenizer_on_stable_characters_and_long_word(encoder):
    characters = map(chr, range(ord(ranked_merges.FIRST_UNSTABLE_CHARACTER) + 9))
    texts = [f"a{c}b 1{c}2 !{c}? {c}{c}'s {c} \n{c}" for c in characters] + [
        "ab" * 5000
    ]
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        get_token_ids(encoder.tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    "merges", [[["a", "b"], ["b", "c"]], [["b", "c"], ["a", "b"], ["ab", "c"]]]
)
def test_encoder_matches_tokenizer_when_merges_cannot_be_inferred_from_ids(merges):
    # Synthetic merges: one case is out of token ID order, the other has an unreachable merge.
    config = json.loads(Path(default_vocabulary_path()).read_text(encoding="utf-8"))
    base_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if len(token) == 1
    }
    config["model"].update(
        vocab=base_vocab | {"bc": 256, "ab": 257, "abc": 258}, merges=merges
    )
    encoder = Encoder(json.dumps(config | {"added_tokens": []}))
    assert encoder.by_parts
    assert encoder.encode([b"abc"])[0].tolist() == get_token_ids(
        encoder.tokenizer, "abc"
    )


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_match_naive_best_fit(limit):
    lengths = random.Random(limit).choices(range(1, 101), k=2000)
    open_loads, closed_loads = [], []
    for length in lengths:
        best_load = max(
            (load for load in open_loads if load + length <= 100), default=0
        )
        if best_load:
            open_loads.remove(best_load)
        elif len(open_loads) == limit and length < 100:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        (closed_loads if best_load + length == 100 else open_loads).append(
            best_load + length
        )

    bins = OpenBins(100, limit).pack(Piece(0, 0, 0, length, b"") for length in lengths)
    actual_loads = [sum(piece.length for piece in pieces) for pieces in bins]
    assert actual_loads == closed_loads + sorted(open_loads, reverse=True)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    full_sequence_text = " ".join(["a"] * 63)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, full_sequence_text),
    ]
    rows += [(5, generate_text(5, 100_000)), (6, full_sequence_text + " a")]
    sequences_df = pack_documents(documents(spark, rows), capacity=64, open_bins=4)

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*get_token_ids(tokenizer, text), 0]
        boundaries = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        for piece, start in enumerate(boundaries[:-1]):
            expected[
                doc_id, piece, start, tuple(token_ids[start : boundaries[piece + 1]])
            ] += 1
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(np.frombuffer(row.token_ids, "<u4").tolist()),
        )
        for row in explode_packed_pieces(sequences_df).collect()
    )
    assert actual == expected


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_packs_sample_corpus_densely_without_shuffle(spark, sample_dir, tokenizer):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    token_ids = {
        doc.doc_id: np.array([*get_token_ids(tokenizer, doc.text), 0], "<u4")
        for doc in docs
    }
    layout_df = queries.sequence_layout(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(layout_df)

    sequence_lengths = defaultdict(int)
    for row in sorted(layout_df.collect(), key=lambda row: row.offset):
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length].tobytes()
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) / (2048 * len(sequence_lengths)) > 0.99
