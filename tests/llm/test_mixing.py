"""Tests that hash-threshold mixing selects the same rows as sorting each source by hash draw."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from somnolake.llm import mixing, queries
from somnolake.operators.frames import literal_frame
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    table,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_weights_df(spark, weights):
    return literal_frame(spark, list(weights.items()), "source string, weight double")


def compute_expected_targets(sizes, weights, total):
    """Compute target sizes by iteratively capping sources and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_thresholds_match_sorting_and_samples_nest_across_budgets(spark):
    rng = random.Random(1)
    # Draws that share their leading bits force the threshold search through every level.
    rows = [
        (source, rng.randint(0, 40), draw)
        for source, count, bits in (("big", 900, 60), (None, 300, 12), ("tiny", 3, 35))
        for draw in rng.sample(range(2**bits), count)
    ]
    sizes_df = literal_frame(spark, rows, "source string, size bigint, draw bigint")
    weights = {"big": 1.0, None: 2.0, "tiny": 5.0}
    budgets = (0.1, 0.5, 1.0)
    plan = mixing.plan_mix(sizes_df, make_weights_df(spark, weights), budgets)
    result_rows = mixing.with_copy_counts(sizes_df, plan).collect()
    copies = {(row.budget, row.source, row.draw): row.copies for row in result_rows}

    sizes = {
        source: sum(size for row_source, size, _ in rows if row_source == source)
        for source in weights
    }
    for budget in budgets:
        for source, target in compute_expected_targets(
            sizes, weights, budget * sum(sizes.values())
        ).items():
            epochs, remaining = divmod(round(target), sizes[source])
            for draw, size in sorted(
                (draw, size) for row_source, size, draw in rows if row_source == source
            ):
                if size:
                    assert copies[budget, source, draw] == epochs + (
                        2 * remaining >= size
                    )
                remaining -= size
    for source, _, draw in rows:
        copies_by_budget = [copies[budget, source, draw] for budget in budgets]
        assert copies_by_budget == sorted(copies_by_budget)


def test_edge_case_rows(spark):
    rows = [
        (1, "word " * 200_000, "long"),
        (None, "no id", None),
        (2, "twice over", "repeats"),
        (2, "twice over", "repeats"),
        (3, None, "wordless"),
        (4, "", "wordless"),
        (5, "not asked for", "unweighted"),
    ]
    docs = table(spark, rows, SCHEMA)
    weights_df = make_weights_df(
        spark, dict.fromkeys(["long", None, "repeats", "wordless"], 1.0)
    )
    mixed_df = mixing.mix_sources(docs, weights_df)
    result_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in result_rows) == {1: 1, None: 3, 2: 6}
    assert mixed_df.columns == docs.columns
    assert_extra_columns_preserved(result_rows)
    assert_no_python_udfs(mixed_df)


def test_empty_input(spark):
    docs = table(spark, [], SCHEMA)
    assert mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, [1])).isEmpty()


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "é", "B", "a", "b"]
    docs = table(spark, [(1, "", source) for source in sources], SCHEMA)
    weights = dict(mixing.assign_cyclic_weights(docs, [5, 2, 1]).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        d.doc_id: len(split_words(d.text)) for d in docs
    }

    sources = sorted({row.source for row in rows})
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    for source, target in compute_expected_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
    assert all(row.taken <= 3 * row.size for row in rows)
