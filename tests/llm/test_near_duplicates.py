"""Tests for SimHash clusters and fingerprints against a brute-force Python reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from somnolake.llm import fingerprints, queries
from somnolake.llm.bit_votes import compute_simhash
from somnolake.llm.hamming import find_pairs_within_radius
from somnolake.llm.near_duplicates import drop_near_duplicates, cluster_by_simhash
from somnolake.operators.frames import literal_frame
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    find_connected_components,
    generate_text,
    replace_words,
    build_shingles,
    table,
)
from tests.support.plans import get_physical_plan

LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "One"),
    (5, "ONE\t"),
    (6, "Équal  but for\vcase"),
    (7, "équal but for case"),
    (8, LONG_TEXT),
    (9, replace_words(LONG_TEXT, 500)),
    (None, "one"),
    (10, "said twice"),
    (10, "said twice"),
]


def simhash(text, shingle_size=3, weight_fn=lambda term: 1):
    terms = [term.encode() for term in build_shingles(text, shingle_size)]
    hashes = np.array(
        [xxhash.xxh64_intdigest(term, seed=42) for term in terms], np.uint64
    )
    weights = np.array([weight_fn(term) for term in terms], np.uint64)
    set_bit_weights = weights @ (
        hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    )
    return sum(
        1 << bit for bit in range(64) if 2 * set_bit_weights[bit] > weights.sum()
    )


def signed(value):
    return value - (value >> 63 << 64)


def generate_skewed_fingerprints():
    """Generate a dense cluster that forces repeated bucket splits, plus random outliers."""
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 15)]
    bit_flips = (rng.sample(variable_bits, rng.randint(0, 4)) for _ in range(400))
    cluster = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return sorted(map(signed, cluster | {rng.getrandbits(64) for _ in range(100)}))


def within(values, radius):
    distances = (
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(values, 2)
    )
    return [pair for pair in distances if pair[2] <= radius]


@pytest.mark.parametrize(("radius", "blocks"), [(2, 3), (3, 5)])
def test_splitting_skewed_buckets_returns_each_pair_exactly_once(
    spark, folder, radius, blocks
):
    values = generate_skewed_fingerprints()
    nodes_df = literal_frame(
        spark, [(n, n) for n in values], "node bigint, fingerprint bigint"
    )
    pairs_df = find_pairs_within_radius(
        nodes_df, radius, blocks, folder.keep, bucket_rows=16
    )
    assert sorted(pairs_df.collect()) == within(values, radius)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    simhashes = {doc.doc_id: simhash(doc.text) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    cluster_ids = find_connected_components(simhashes, edges)
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id in simhashes
    ]
    assert sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_clusters_edge_case_rows(spark):
    rows = cluster_by_simhash(documents(spark, EDGE_CASE_ROWS)).collect()
    cluster_ids = {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        None: 4,
        6: 6,
        7: 7,
        8: 8,
        9: 8,
        10: 10,
    }
    expected = {
        (doc_id, signed(simhash(text)), cluster_ids[doc_id])
        for doc_id, text in EDGE_CASE_ROWS
    }
    assert (set(rows), len(rows)) == (expected, len(expected))


def test_keeps_one_row_per_cluster_under_skew(spark, small_keys_are_hot):
    base_text = generate_text(3, 3000)
    near_duplicates = [(100 + i, replace_words(base_text, i * 10)) for i in range(150)]
    simhashes = {doc_id: simhash(text) for doc_id, text in near_duplicates}
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]

    docs = documents(spark, EDGE_CASE_ROWS + near_duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    representative_ids = sorted(
        set(find_connected_components(simhashes, edges).values())
    )
    assert sorted(row.doc_id for row in rows) == [
        1,
        4,
        6,
        7,
        8,
        10,
        *representative_ids,
    ]
    assert deduplicated_df.columns == docs.columns
    assert_extra_columns_preserved(rows)


def test_deduplication_join_shuffles_texts_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(drop_near_duplicates(documents(spark, EDGE_CASE_ROWS[:5])))
    assert plan.count("Exchange hashpartitioning") == 2


def test_weighted_fingerprints_of_edge_case_rows(spark):
    fingerprints_df = fingerprints.fingerprint_texts(
        documents(spark, EDGE_CASE_ROWS), keys=["doc_id", "digest"]
    )
    rows = fingerprints_df.collect()
    expected = {
        (doc_id, "extra", signed(simhash(text, 2, len)))
        for doc_id, text in EDGE_CASE_ROWS
    }
    assert (set(rows), len(rows)) == (expected, len(expected))
    assert_no_python_udfs(fingerprints_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_uniform_weight_matches_unweighted_simhash(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    text = generate_text(4, 200)
    fingerprints_df = compute_simhash(
        documents(spark, [(1, text)]), ["doc_id"], 3, lambda _: F.lit(10**12)
    )
    assert fingerprints_df.collect() == [(1, signed(simhash(text)))]


def test_block_tables_find_all_fingerprints_within_radius(spark):
    values = generate_skewed_fingerprints()
    input_values = values + values[:50] * 2
    fingerprints_df = table(
        spark, [(value,) for value in [*input_values, None]], "fingerprint bigint"
    )

    assert sorted(
        fingerprints.find_similar_fingerprints(fingerprints_df).collect()
    ) == within(values, 3)
    counts_df = fingerprints.with_neighbour_counts(fingerprints_df)
    counts = counts_df.select("fingerprint", "neighbours").collect()
    expected_counts = {
        a: sum(((a ^ b) % 2**64).bit_count() <= 3 for b in input_values) - 1
        for a in values
    }
    assert (dict(counts), len(counts)) == (
        {**expected_counts, None: None},
        len(input_values) + 1,
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert cluster_by_simhash(docs).isEmpty()
    assert drop_near_duplicates(docs).isEmpty()
    assert fingerprints.with_neighbour_counts(
        fingerprints.fingerprint_texts(docs)
    ).isEmpty()
