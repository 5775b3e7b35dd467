"""Tests for passage deduplication against brute-force window lookup and paragraph comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from somnolake.llm import paragraph_links, queries
from somnolake.llm.repeated_passages import remove_repeated_passages
from somnolake.llm.tiles import in_tiles
from somnolake.llm.word_hashes import Banding, Words
from somnolake.operators.frames import literal_frame
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    find_connected_components,
    generate_text,
    replace_words,
    build_shingles,
    split_words,
)
from tests.support.compare import assert_same_rows


def find_similar_pairs(paragraphs):
    """Yield pairs of keys whose texts have a Jaccard similarity of at least 0.8."""
    shingle_sets = {
        key: set(build_shingles(text, 5)) for key, text in paragraphs.items()
    }
    inverted_index = defaultdict(set)
    for key, shingles in shingle_sets.items():
        for candidate in set().union(
            *(inverted_index[shingle] for shingle in shingles)
        ):
            if (
                len(shingles & shingle_sets[candidate])
                / len(shingles | shingle_sets[candidate])
                >= 0.8
            ):
                yield key, candidate
        for shingle in shingles:
            inverted_index[shingle].add(key)


def get_expected_words(texts):
    """Return each document's words, minus windows and near-duplicate paragraphs seen at a lower ID."""
    removed = defaultdict(set)
    paragraphs = {}
    first_doc_by_window = {}
    for doc_id, text in sorted(texts.items()):
        words, offset = split_words(text), 0
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + 50]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + 50))
        for line in text.split("\n"):
            word_count = len(split_words(line))
            if word_count >= 50:
                paragraphs[doc_id, offset, offset + word_count] = line
            offset += word_count
    for (doc_id, start, end), representative in find_connected_components(
        paragraphs, find_similar_pairs(paragraphs)
    ).items():
        if representative[0] < doc_id:
            removed[doc_id].update(range(start, end))
    return {
        doc_id: [
            word
            for offset, word in enumerate(split_words(text))
            if offset not in removed[doc_id]
        ]
        for doc_id, text in texts.items()
    }


def test_tuned_banding_meets_recall_target_and_expected_collision_rate():
    banding = Banding.tuned(threshold=0.8, recall=0.999, max_hashes=96)
    assert banding == (18, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(threshold=0.1, recall=0.999, max_hashes=8)

    # Changing one word in 49 leaves 40 of 50 shingles in common (Jaccard similarity 0.8).
    originals = [generate_text(seed, 49) for seed in range(2000)]
    words = Words(
        [
            text.encode()
            for original in originals
            for text in (original, replace_words(original, 20))
        ]
    )
    bands = words.minhash_bands(*words.runs(words.line, 1), 5, banding)
    collisions = bands[::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.01)
    assert collisions.any(axis=1).mean() >= 0.997
    assert len(np.unique(bands[::2])) == bands[::2].size


def test_removes_injected_passages_and_near_duplicates(spark, small_keys_are_hot):
    passage = generate_text(1, 70)
    paragraph = generate_text(2, 120)
    rng = random.Random(3)
    min_length_passage = generate_text(3, 50)
    short_passage = generate_text(4, 49)
    texts = [
        f"{generate_text(10 + n, 60)} {passage} {generate_text(50 + n, n)}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(90 + n, 30)} {min_length_passage}\n{generate_text(95 + n, 9)} {short_passage}"
        for n in (0, 1)
    ]
    texts += [" ".join(passage.split()[10:65]).upper().replace(" ", "\n ", 7)]
    texts += [
        replace_words(paragraph, *rng.sample(range(120), n % 5)) for n in range(60)
    ]
    texts += [
        "la " * 300,
        "tra " + "la " * 80,
        f"{generate_text(5, 60)}\n{generate_text(5, 60)}",
    ]

    rows = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    expected = get_expected_words(dict(enumerate(texts)))
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    spans = {row.doc_id: row.removed_spans for row in rows}
    for doc_id, injected_passage, source_id in (
        (7, passage, 0),
        (21, min_length_passage, 20),
    ):
        start, end = re.search(injected_passage.encode(), texts[doc_id].encode()).span()
        assert spans[doc_id] == [(start, end, source_id)]


def test_removes_every_occurrence_of_copied_passage(spark):
    passages = [generate_text(seed, 52) for seed in range(5)]
    padded_texts = [
        f"{generate_text(10 + n, 60)} {passage} {generate_text(20 + n, 60)}"
        for n, passage in enumerate(passages)
    ]
    repeated_texts = [
        " ".join([text, text, text.replace(" ", " \t")]) for text in padded_texts
    ]
    texts = dict(enumerate([*passages, *repeated_texts]))

    rows = remove_repeated_passages(documents(spark, texts.items())).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == get_expected_words(
        texts
    )
    source_ids = [
        [span.source_id for span in row.removed_spans] for row in sorted(rows)
    ]
    assert source_ids == [[]] * 5 + [[n] * 3 for n in range(5)]


def test_duplicate_of_quoting_text_is_attributed_to_earliest_source(spark):
    passage = generate_text(1, 50)
    quoting_text = f"{generate_text(2, 60)} {passage} {generate_text(3, 60)}"
    docs = documents(spark, enumerate([passage, quoting_text, quoting_text]))
    duplicate_row = max(remove_repeated_passages(docs).collect())
    assert duplicate_row.removed_spans == [(0, len(quoting_text.encode()), 0)]


def find_single_bucket_components(folder, texts):
    rows = [(node_id, node_id, text.encode(), [0]) for node_id, text in texts.items()]
    schema = "id bigint, node bigint, quote binary, bands array<bigint>"
    paragraphs_df = folder.keep(literal_frame(folder.spark, rows, schema))
    edges_df = paragraph_links.link_similar_paragraphs(
        paragraphs_df, 5, 0.8, folder.keep
    )
    return find_connected_components(texts, edges_df.collect())


def test_skewed_bucket_components_match_brute_force(folder, monkeypatch):
    monkeypatch.setattr(paragraph_links, "TILE_ROWS", 16)
    base_text = generate_text(6, 60)
    rng = random.Random(6)
    texts = {
        node_id: replace_words(base_text, *rng.sample(range(0, 60, 4), 3))
        for node_id in range(90)
    }
    # Variants edited at the same positions: similar, dissimilar, and linked only via a shorter text.
    for node_id in range(90, 120):
        positions = [(30,), (10, 30, 50), range(52, 60)][node_id % 3]
        texts[node_id] = replace_words(base_text, *positions, mark=f"own{node_id}_")
    texts[120] = " ".join(base_text.split()[:52])

    expected = find_connected_components(texts, find_similar_pairs(texts))
    assert 5 < len(set(expected.values())) < 100
    assert expected[92] == expected[95] and expected[91] != expected[94]
    assert find_single_bucket_components(folder, texts) == expected


def test_templated_texts_avoid_pairwise_comparison(folder, monkeypatch):
    tiled_row_counts = []

    def spy_in_tiles(*args):
        tiles_df = in_tiles(*args)
        tiled_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(paragraph_links, "in_tiles", spy_in_tiles)
    template = generate_text(9, 60)
    texts = {
        n: replace_words(template, 10 + n % 10, 40, mark=f"own{n}_")
        for n in range(5000)
    }
    assert find_single_bucket_components(folder, texts) == {
        node_id: node_id for node_id in texts
    }
    assert sum(tiled_row_counts) <= 20


def test_edge_case_rows(spark):
    text = generate_text(7, 55)
    long_text = generate_text(8, 150_000)
    rows = [(None, text), (1, None), (2, ""), (3, " \n"), (4, text), (4, text)]
    rows += [(5, long_text), (6, f"Before\n{replace_words(long_text, 9)}\nafter")]
    docs = documents(spark, rows).selectExpr("*", "1 AS removed_spans")
    result_rows = remove_repeated_passages(docs).collect()
    expected = [(None, ""), *rows[1:-1], (6, "Before\n\nafter")]
    assert_same_rows([(row.doc_id, row.text) for row in result_rows], expected)
    assert_extra_columns_preserved(result_rows)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts = dict(docs.collect())
    rows = queries.without_repeated_passages(spark, sample_dir).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == get_expected_words(
        texts
    )
    assert all(row.text == texts[row.doc_id] for row in rows if not row.removed_spans)
