"""Tests for the rule ensemble: fitting, compiled scoring and accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnolake.llm import queries
from somnolake.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_quality_model,
    text_statistics,
)
from somnolake.llm.rule_fitting import holds, fit_lasso_logistic, propose_rules
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_lasso_selects_few_rules_and_learns_conjunction():
    rng = np.random.default_rng(0)
    values = rng.uniform(size=(3000, 6))
    ground_truth = (values[:, 0] > 0.3) & (values[:, 4] <= 0.6)
    labels = (ground_truth ^ (rng.uniform(size=3000) < 0.03)).astype(float)[:2000]
    rules = propose_rules(values[:2000], labels, trees=30, depth=3, seed=0)
    features = np.column_stack([holds(rule, values) for rule in rules])

    intercept, weights = fit_lasso_logistic(features[:2000], labels, penalty=0.01)
    margins = intercept + features @ weights
    gradient = features[:2000].T @ (1 / (1 + np.exp(-margins[:2000])) - labels) / 2000
    assert np.abs(gradient).max() == pytest.approx(0.01, rel=0.02)
    assert np.count_nonzero(weights) < len(rules) / 10
    assert ((margins > 0) == ground_truth)[2000:].mean() > 0.98


def test_statistics_of_short_and_null_texts(spark):
    docs = documents(spark, [(1, "An an 12.\nword! word!\nAn an 12."), (2, None)])
    stats = dict(docs.select("doc_id", text_statistics("text")).collect())
    assert stats[2] == [0] * len(STATISTICS)
    word_stats = [8, 31 / 8, 8 / 3, 6 / 8, 4 / 8, np.log(5) / np.log(9)]
    assert stats[1] == pytest.approx(
        [*word_stats, 2 / 3, 2 / 31, 4 / 31, 2 / 31, 2 / 8]
    )


def test_fits_on_edge_case_rows_and_scores_match_rules(spark):
    # The low-quality texts are synthetic.
    rows = [
        (n, generate_text(n, 30 + n) if n % 2 else "BUY NOW!!! " * (5 + n))
        for n in range(40)
    ]
    rows += [
        (None, generate_text(40, 50)),
        (41, None),
        (42, ""),
        (43, generate_text(43, 100_000)),
        rows[1],
    ]
    labels = [(n, n % 2) for n in range(40)] + [(1, 1), (None, 0), (41, None), (999, 0)]
    docs = documents(spark, rows)
    model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA), max_rows=30)

    scored_df = docs.select("doc_id", model.score("text"), text_statistics("text"))
    assert_no_python_udfs(scored_df)
    ids, scores, stats = zip(*scored_df.collect(), strict=True)
    margins = sum(weight * holds(rule, np.array(stats)) for rule, weight in model.rules)
    assert scores == pytest.approx(1 / (1 + np.exp(-model.intercept - margins)))
    assert scores[ids.index(41)] == scores[ids.index(42)]
    assert any(name in str(model) for name in STATISTICS)

    filtered_rows = drop_low_quality(
        docs.filter("doc_id IS NULL OR doc_id < 40"), model, 0.3
    ).collect()
    assert sorted(row.doc_id or 0 for row in filtered_rows) == [0, 1, *range(1, 40, 2)]
    assert_extra_columns_preserved(filtered_rows)


def test_score_is_constant_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a"), (2, "b c")])
    for train_df, labels, expected_score in (
        (docs, [(1, 1), (2, 1)], 0.75),
        (documents(spark, []), [], 0.5),
    ):
        model = fit_quality_model(train_df, table(spark, labels, LABEL_SCHEMA))
        assert (
            docs.select(model.score("text")).collect()
            == [(pytest.approx(expected_score),)] * 2
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) / len(predictions) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr(
        "if(crc32(CAST(doc_id AS string)) % 5 = 0, 1 - quality, quality)"
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, sample_dir
    )
