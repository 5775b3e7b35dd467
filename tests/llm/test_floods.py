"""Data skew tests: without broadcast joins, no task gets all rows for one source, URL or text.

All texts and URLs are synthetic.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from somnolake.llm.fingerprints import fingerprint_texts, with_neighbour_counts
from somnolake.llm.mixing import mix_sources
from somnolake.llm.near_duplicates import cluster_by_simhash
from somnolake.llm.queries import URL_RULES
from somnolake.llm.repeated_lines import remove_repeated_lines
from somnolake.llm.repeated_passages import remove_repeated_passages
from somnolake.llm.tiles import in_tiles
from somnolake.llm.url_rules import RULES_SCHEMA, apply_url_rules
from somnolake.operators.frames import literal_frame
from tests.llm.support import generate_text
from tests.support.plans import get_max_partition_share, get_physical_plan

pytestmark = pytest.mark.usefixtures("small_keys_are_hot", "plain_shuffles")

ROWS = 1200
DUPLICATE_IDS = range(0, ROWS, 2)
# Half of the rows share a key, so a partition holding all of them would exceed this threshold.
MAX_PARTITION_SHARE = 0.4


@pytest.fixture
def docs(spark, folder):
    """Write documents to eight files, with every other row sharing one text, source and URL."""
    seeds = (
        (doc_id, 0 if doc_id in DUPLICATE_IDS else doc_id) for doc_id in range(ROWS)
    )
    rows = [
        (
            doc_id,
            generate_text(seed, 60),
            f"site{seed}",
            f"http://site{seed}.net/es/",
            "<p>",
        )
        for doc_id, seed in seeds
    ]
    schema = "doc_id bigint, text string, source string, url string, html string"
    return folder.keep(literal_frame(spark, rows, schema).repartition(8))


@pytest.fixture
def file_sizes(monkeypatch):
    """Capture the columns and per-file row counts of every Parquet write during the test."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts = [
            pq.read_metadata(file).num_rows for file in Path(path).glob("*.parquet")
        ]
        writes.append((set(writer._df.columns), row_counts))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return writes


def test_mix_sources_handles_skewed_source(docs):
    weights = docs.groupBy("source").count().withColumnRenamed("count", "weight")
    mixed_df = mix_sources(docs, weights, budget=1.5)
    assert mixed_df.filter("source = 'site0'").count() == 1.5 * len(DUPLICATE_IDS)
    assert get_max_partition_share(mixed_df) < MAX_PARTITION_SHARE


def test_clustering_handles_skewed_simhash(docs):
    clusters = cluster_by_simhash(docs)
    assert {row.doc_id for row in clusters.filter("component_id = 0").collect()} == set(
        DUPLICATE_IDS
    )
    assert get_max_partition_share(clusters) < MAX_PARTITION_SHARE


def test_neighbour_counts_handle_skewed_fingerprint(docs, folder):
    result_df = with_neighbour_counts(folder.keep(fingerprint_texts(docs)))
    neighbours = Counter(row.neighbours for row in result_df.collect())
    assert neighbours == {
        len(DUPLICATE_IDS) - 1: len(DUPLICATE_IDS),
        0: ROWS - len(DUPLICATE_IDS),
    }
    assert get_max_partition_share(result_df) < MAX_PARTITION_SHARE


def test_url_rules_handle_skewed_url_and_prune_html_column(spark, docs):
    result_df = apply_url_rules(
        docs, literal_frame(spark, URL_RULES, RULES_SCHEMA)
    ).select("url", "rule")
    assert Counter(row.rule for row in result_df.collect()) == {"net/es/": ROWS}
    assert get_max_partition_share(result_df) < MAX_PARTITION_SHARE
    assert "html" not in get_physical_plan(result_df)


def test_tiling_handles_skewed_bucket(spark, folder):
    members = spark.range(ROWS).selectExpr("0 AS bucket", "id % 2 = 0 AS is_left", "id")
    assert (
        get_max_partition_share(in_tiles(members, 100, folder.keep))
        < MAX_PARTITION_SHARE
    )


def test_line_deduplication_uses_salted_joins(docs, written_plans):
    empty_docs = remove_repeated_lines(docs).filter("text = ''").collect()
    assert sorted(row.doc_id for row in empty_docs) == list(DUPLICATE_IDS[1:])
    joins = [line for line in "".join(written_plans).splitlines() if "Inner" in line]
    assert len(joins) == 2 and all("_spread" in join for join in joins)


def test_passage_deduplication_handles_skewed_passage(docs, file_sizes):
    empty_docs = remove_repeated_passages(docs).filter("text = ''").collect()
    assert sorted(row.doc_id for row in empty_docs) == list(DUPLICATE_IDS[1:])
    occurrence_writes = [
        counts for columns, counts in file_sizes if {"unit", "document"} <= columns
    ]
    assert occurrence_writes and all(
        max(counts) < MAX_PARTITION_SHARE * sum(counts) for counts in occurrence_writes
    )


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_deduplication_handles_skewed_null_ids(docs, remove):
    is_duplicate = F.col("doc_id").isin(*DUPLICATE_IDS[1:])
    deduped_df = remove(
        docs.withColumn("doc_id", F.when(~is_duplicate, F.col("doc_id")))
    )
    empty_counts_by_id = Counter(
        row.doc_id for row in deduped_df.filter("text = ''").collect()
    )
    assert empty_counts_by_id == {None: len(DUPLICATE_IDS) - 1}
    assert get_max_partition_share(deduped_df) < MAX_PARTITION_SHARE
