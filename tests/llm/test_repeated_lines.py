"""Tests for patience diff and cross-document deduplication of line blocks."""

from __future__ import annotations

import random
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somnolake.llm import queries, repeated_lines
from somnolake.llm.patience import patience_matches
from somnolake.llm.repeated_lines import remove_repeated_lines
from tests.llm.support import assert_extra_columns_preserved, documents, generate_text
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

A, B, C, D, E, X, Y = (generate_text(seed, 12) for seed in range(7))


def run_line_deduplication(spark, *texts, **options):
    """Return (remaining lines, removed blocks) for each document, given as a list of lines."""
    docs = documents(spark, enumerate("\n".join(lines) for lines in texts))
    rows = sorted(remove_repeated_lines(docs, **options).collect())
    return [(row.text.split("\n"), row.removed_blocks) for row in rows]


def get_expected_lines(lines, earlier_texts):
    """Return the lines that remain after diffing against every earlier text."""
    removed = set()
    line_numbers = [i for i, line in enumerate(lines) if line]
    current_lines = [lines[i] for i in line_numbers]
    for earlier_lines in ([line for line in text if line] for text in earlier_texts):
        current_indices = [
            i for i, line in enumerate(current_lines) if line in earlier_lines
        ]
        earlier_indices = [
            i for i, line in enumerate(earlier_lines) if line in current_lines
        ]
        matches = patience_matches(
            [current_lines[i] for i in current_indices],
            [earlier_lines[i] for i in earlier_indices],
        )
        offsets = {
            current_indices[a]: (current_indices[a] - n, earlier_indices[b] - n)
            for n, (a, b) in enumerate(matches)
        }
        for block in (list(run) for _, run in groupby(offsets, offsets.get)):
            if sum(len(current_lines[i]) for i in block) >= 40 or len(block) == len(
                current_lines
            ):
                removed.update(
                    range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
                )
    return [line for i, line in enumerate(lines) if i not in removed] or [""]


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=15), st.text("abcdef", max_size=15))
def test_matches_are_equal_items_in_order(left, right):
    matches = patience_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(patience_matches(left, left)) == len(left)


def test_unique_items_anchor_alignment_and_repeated_items_fill_gaps():
    assert patience_matches("zabc", "abcz") == [(1, 0), (2, 1), (3, 2)]
    assert patience_matches("x-a--b", "y--a--c") == [(1, 2), (2, 3), (3, 4), (4, 5)]
    assert patience_matches("a---", "---a") == [(0, 3)]


def test_removes_aligned_blocks_from_later_document(spark):
    first = [A, "}", B, C, D]
    second = [E, "short line"]
    assert run_line_deduplication(
        spark,
        first,
        second,
        [X, f"  {A}\r", "", "}", B, Y, D, E],
        ["short line", generate_text(10, 12), "}"],
        [D, B, C],
        [generate_text(11, 12)] * 2,
    ) == [
        (first, []),
        (second, []),
        ([X, Y], [(1, 5, 0), (6, 7, 0), (7, 8, 1)]),
        (["short line", generate_text(10, 12), "}"], []),
        ([D], [(1, 3, 0)]),
        ([generate_text(11, 12)] * 2, []),
    ]


def test_duplicate_of_reordered_text_becomes_empty(spark):
    assert (
        run_line_deduplication(spark, [A, B], *[[B, A]] * 3)[2:]
        == [([""], [(0, 2, 1)])] * 2
    )


def test_removes_block_whose_lines_first_occur_in_separate_documents(spark):
    block = ["x" * 15, "y" * 15, "z" * 15]
    results = run_line_deduplication(
        spark, *([line] for line in block), [A, *block], [*block, B]
    )
    assert results[3:] == [([A, *block], []), ([B], [(0, 3, 3)])]


@pytest.mark.parametrize("rare_count", [2, 100])
def test_removals_match_brute_force_diff(spark, rare_count):
    rng = random.Random(0)
    line_pool = [A, B, C, D, "", "", "}", "-", *(letter * 15 for letter in "uvwxyz")]
    texts = [rng.choices(line_pool, k=rng.randint(1, 9)) for _ in range(300)]
    expected = [get_expected_lines(lines, texts[:i]) for i, lines in enumerate(texts)]
    assert [
        lines
        for lines, _ in run_line_deduplication(spark, *texts, rare_count=rare_count)
    ] == expected


def test_removes_frequent_footers_and_passages(spark):
    unique_lines = [generate_text(100 + i, 12) for i in range(20)]
    with_footer = [[line, X] for line in unique_lines[:10]]
    with_passage = [[A, B, C, D, line] for line in unique_lines[10:]]
    results = run_line_deduplication(
        spark, *with_footer, *with_passage, *[["tiny copy"]] * 10, rare_count=3
    )
    assert [lines for lines, _ in results] == [
        with_footer[0],
        *([line] for line in unique_lines[1:10]),
        with_passage[0],
        *([line] for line in unique_lines[11:]),
        ["tiny copy"],
        *[[""]] * 9,
    ]


def test_min_block_size_is_independent_of_frequency(spark):
    footers = [["x" * 40], ["y" * 20, "z" * 20], ["w" * 39]]
    texts = [[generate_text(100 + n, 12), *footers[n % 3]] for n in range(3 * 101)]
    expected = [
        lines if n < 3 or n % 3 == 2 else lines[:1] for n, lines in enumerate(texts)
    ]
    assert [lines for lines, _ in run_line_deduplication(spark, *texts)] == expected


def test_large_source_is_not_fully_replicated_to_each_quoting_document(
    spark, monkeypatch
):
    original_align = repeated_lines._aligned_blocks
    pair_counts = []

    def spy_aligned_blocks(outlines, pairs, min_chars):
        pair_counts.append(pairs.count())
        return original_align(outlines, pairs, min_chars)

    monkeypatch.setattr(repeated_lines, "_aligned_blocks", spy_aligned_blocks)
    excerpts = [["*", generate_text(seed, 12), "*", "-", "*"] for seed in range(1000)]
    source_lines = [line for excerpt in excerpts for line in excerpt]
    assert run_line_deduplication(spark, source_lines, *excerpts) == [
        (source_lines, []),
        *[([""], [(0, 5, 0)])] * 1000,
    ]
    # Of the source's 40 pages, an excerpt needs its own and the one where its separators first occur.
    assert pair_counts[0] < 2.1 * len(excerpts)


def test_edge_case_rows(spark):
    lines = [
        f"line {number} of a made-up document that is very long"
        for number in range(30_000)
    ]
    edited_lines = [
        "new" if number % 3 == 0 else line for number, line in enumerate(lines)
    ]
    rows = [(None, A), (1, None), (2, ""), (3, " \n"), (4, A), (4, A), (5, " \n")]
    rows += [(6, "\n".join(lines)), (7, "\n".join(edited_lines))]
    docs = documents(spark, rows).selectExpr("*", "1 AS removed_blocks")
    result_rows = remove_repeated_lines(docs).collect()
    expected = [(None, ""), *rows[1:-1], (7, "\n".join(["new"] * 10_000))]
    assert_same_rows([(row.doc_id, row.text) for row in result_rows], expected)
    assert_extra_columns_preserved(result_rows)


def test_joins_removals_to_texts_without_broadcast_or_sort(spark):
    plan = get_physical_plan(remove_repeated_lines(documents(spark, [(1, A), (2, A)])))
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "Sort" not in plan


def test_empty_input(spark):
    assert run_line_deduplication(spark) == []


def test_deduplicates_sample_corpus_and_preserves_distinct_lines(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts, seen = dict(docs.collect()), set()
    rows = sorted(queries.without_repeated_lines(spark, sample_dir).collect())
    for row in rows:
        text = texts[row.doc_id]
        for start, end, source_id in row.removed_blocks:
            assert source_id < row.doc_id
            assert all(
                line.strip() in texts[source_id] for line in text.split("\n")[start:end]
            )
        assert row.removed_chars == len(text) - len(row.text)
        assert row.text == "" or text not in seen
        seen.add(text)

    def get_distinct_lines(corpus):
        return {line.strip() for text in corpus for line in text.split("\n")} - {""}

    assert len(rows) == len(texts)
    assert get_distinct_lines(row.text for row in rows) == get_distinct_lines(
        texts.values()
    )
