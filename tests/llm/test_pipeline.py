"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from somnolake.llm.queries import read_table
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages_separately(docs, sample_dir, folder):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := folder.keep(stage(docs.sparkSession, docs, sample_dir)))
    return outputs


def test_each_stage_takes_effect_and_output_matches_end_to_end_run(
    spark, sample_dir, folder
):
    docs = read_table(spark, sample_dir, "documents")
    *stage_dfs, pieces_df = run_stages_separately(docs, sample_dir, folder)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, trimmed, deduplicated, mixed = (df.collect() for df in stage_dfs)

    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    retained_counts = Counter(labels.get(row.doc_id) for row in filtered)
    label_counts = Counter(labels.values())
    assert (
        retained_counts[1] >= 0.98 * label_counts[1]
        and retained_counts[0] <= 0.1 * label_counts[0]
    )

    assert len(trimmed) == len(filtered)
    assert sum(len(row.text) for row in trimmed) < sum(
        len(row.text) for row in filtered
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)

    assert set(deduplicated) < set(trimmed)
    assert len({row.text for row in deduplicated}) == len(deduplicated)

    assert set(mixed) < set(deduplicated)
    assert 1 < max(Counter(mixed).values()) <= 3

    assert_same_rows(
        pieces_df.filter("piece = 0").select("doc_id"), [row[:1] for row in mixed]
    )
    content_columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert_same_rows(
        corpus_pipeline.run(spark, sample_dir).select(content_columns),
        pieces_df.select(content_columns),
    )


def test_edge_case_rows_pass_through_every_stage(spark, sample_dir, folder):
    positive_labels_df = read_table(spark, sample_dir, "labels").filter("quality = 1")
    high_quality_df = (
        read_table(spark, sample_dir, "documents")
        .join(positive_labels_df, "doc_id")
        .select("text")
    )
    (first_text,), (second_text,) = (
        high_quality_df.filter(F.length("text") > 2000)
        .distinct()
        .orderBy("text")
        .take(2)
    )
    rows = [
        (1, first_text, None, None, None),
        (1, first_text, None, None, None),
        (2, first_text, "en", "web", 1),
        (None, second_text, "en", None, 1),
        (3, None, "en", "web", None),
        (4, "", "en", "web", 0),
        (5, "word " * 300_000, "en", "web", 1),
    ]
    docs = table(spark, rows, SCHEMA).selectExpr("*", "'extra' AS removed_blocks")
    *stage_dfs, pieces_df = run_stages_separately(docs, sample_dir, folder)
    for stage_df in stage_dfs:
        assert stage_df.dtypes == docs.dtypes
        assert_extra_columns_preserved(stage_df.collect())
    assert_same_rows(
        stage_dfs[2].filter("text <> ''").select("doc_id"), [(1,), (None,)]
    )
    assert {1, None} <= {row.doc_id for row in pieces_df.collect()}


def test_empty_input(spark, sample_dir, folder):
    outputs = run_stages_separately(table(spark, [], SCHEMA), sample_dir, folder)
    assert all(df.isEmpty() for df in outputs)
