"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm import mixing
from somnolake.llm.bit_votes import to_hex
from somnolake.llm.near_duplicates import cluster_by_simhash
from somnolake.llm.neighbours import find_approximate_neighbours
from somnolake.llm.packing import pack_documents, explode_packed_pieces
from somnolake.llm.quality import RuleModel, fit_quality_model
from somnolake.llm.repeated_lines import remove_repeated_lines
from somnolake.llm.repeated_passages import remove_repeated_passages
from somnolake.llm.steps import materialize_result
from somnolake.llm.texts import or_empty
from somnolake.llm.url_rules import RULES_SCHEMA, apply_url_rules
from somnolake.operators.frames import literal_frame
from somnolake.sources.extracts import extract_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3
NUM_FOLDS = 5
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(extract_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a reweighted, corpus-sized mix."""
    docs = mixing.with_size_and_draw(read_table(spark, data_dir, "documents"))
    doc_sizes = materialize_result(docs.select("doc_id", "source", "size", "draw"))
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.with_copy_counts(doc_sizes, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    sequences = pack_documents(read_table(spark, data_dir, "documents"))
    return explode_packed_pieces(sequences).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance up to 2)."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", to_hex("fingerprint"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's deciding rule and verdict from `URL_RULES`; unmatched pages are allowed."""
    rules = literal_frame(spark, URL_RULES, RULES_SCHEMA)
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return find_approximate_neighbours(queries, vectors, NUM_NEIGHBOURS)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    deduplicated = remove_repeated_lines(_read_texts_with_length(spark, data_dir))
    return deduplicated.select("doc_id", "text", _removed_chars(), "removed_blocks")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(_read_texts_with_length(spark, data_dir))
    return deduplicated.select("doc_id", "text", _removed_chars(), "removed_spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(spark, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleModel:
    """Fit the quality classifier on the labelled documents, excluding the 20% holdout set."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def _read_texts_with_length(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", "text", F.length(or_empty("text")).alias("chars"))


def _removed_chars() -> Column:
    return (
        (F.col("chars") - F.length(or_empty("text")))
        .cast("bigint")
        .alias("removed_chars")
    )
