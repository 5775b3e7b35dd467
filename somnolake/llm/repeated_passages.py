"""Remove long passages that are exact or near duplicates of text in an earlier document.

Texts are split into units (paragraphs and word segments) with MinHash bands (see `paragraphs`).
Units with no bucket collisions are dropped first and identical units are deduplicated. Only those
that still collide have their text fetched and verified: paragraphs by Jaccard similarity, segments
window by window. Similar paragraphs form connected components, in each of which only the earliest
document keeps its paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.paragraph_links import link_similar_paragraphs
from somnolake.llm.paragraphs import extract_text_units, hash_word_windows
from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.llm.texts import (
    map_retained_spans,
    document_key,
    doc_id_from_key,
    let,
    join_document_results,
)
from somnolake.llm.word_hashes import Banding
from somnolake.operators.components import connected_components
from somnolake.operators.skew import SALT_COLUMN, HotKeys
from somnolake.operators.spread import skew_aware_join

SPANS_TYPE = "array<struct<start int, end int, source_id bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 96,
) -> DataFrame:
    """Return all rows, with duplicate passages removed from `text` and listed in `removed_spans`.

    A span is a UTF-8 byte range [`start`, `end`) of the original text and the `source_id` of the
    earliest document it duplicates. Ignoring ASCII case and whitespace, this removes:

    - every sequence of `min_words` words that also appears in an earlier document, with no misses;
    - every paragraph of at least `min_words` words linked to one in an earlier document by a chain
      of Jaccard similarities of at least `threshold`. The bands use at most `max_hashes` hashes in
      total and find any pair of that similarity with probability at least `recall`.

    Texts of any length are searched in full. Null, empty and short texts are unchanged, and repeats
    within a document are kept. Documents are ordered by ascending id, nulls last; duplicate rows
    count as one document and get the same result (see `texts.document_key`). Other columns pass
    through, except that an existing `removed_spans` is replaced. Empty input produces empty output.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("shingles need at least one word and at most min_words")
    banding = Banding.tuned(threshold, recall, max_hashes)
    with written_steps(docs.sparkSession) as materialize:
        units = materialize(extract_text_units(docs, min_words, shingle_words, banding))
        locations = materialize(
            _join_location_lookup(
                units.drop("bands"), materialize(_find_colliding_units(units)), "unit"
            )
        )
        first_occurrences = materialize(_get_first_occurrences(locations))
        candidates = materialize(
            _with_unit_text(_select_candidates(locations, first_occurrences), docs)
        )

        segments = candidates.filter("NOT is_paragraph").select(
            "node.*", "unit", "quote"
        )
        windows = materialize(_find_repeated_windows(segments, min_words, materialize))
        window_sources = windows.groupBy(F.col("stretch").alias("unit")).agg(
            F.min("source").alias("of")
        )

        paragraphs = candidates.filter("is_paragraph").withColumnRenamed("unit", "id")
        edges = link_similar_paragraphs(
            paragraphs, shingle_words, threshold, materialize
        )
        unit_sources = (
            first_occurrences.join(
                connected_components(edges, materialize), "node", "left"
            )
            .select("unit", F.coalesce("component", "node")["document"].alias("holder"))
            .join(window_sources, "unit", "left")
            .select("unit", "holder", F.least("holder", "of").alias("source"))
        )
        duplicate_units = _join_location_lookup(
            locations, materialize(unit_sources), "unit"
        ).filter("holder < document")
        duplicate_spans = materialize_result(
            _merge_spans(duplicate_units.unionByName(windows, allowMissingColumns=True))
        )

    spans = F.col("removed_spans")
    return join_document_results(docs, duplicate_spans).withColumns(
        {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(
                _remove_spans(spans)
            ),
            "removed_spans": F.coalesce(spans, F.array().cast(SPANS_TYPE)),
        }
    )


def _join_location_lookup(
    locations: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Join locations to a lookup table, handling skew from text shared by many documents."""
    return skew_aware_join(locations, lookup, [join_key], apart_by=["document"])


def _find_colliding_units(units: DataFrame) -> DataFrame:
    """Return units that repeat or share a band, with the `bands` where they collide with others."""
    unit_bands = units.select("unit", F.explode("bands").alias("band"))
    bucket_window = Window.partitionBy("band", SALT_COLUMN)
    is_hot = F.col(SALT_COLUMN) > 0
    return (
        HotKeys.find(unit_bands, "band")
        .scatter(unit_bands)
        .withColumns(
            {
                "shared": is_hot | (F.count("*").over(bucket_window) > 1),
                "mixed": is_hot
                | (
                    F.min("unit").over(bucket_window)
                    < F.max("unit").over(bucket_window)
                ),
            }
        )
        .filter("shared")
        .groupBy("unit")
        .agg(F.collect_set(F.when(F.col("mixed"), F.col("band"))).alias("bands"))
    )


def _get_first_occurrences(locations: DataFrame) -> DataFrame:
    """Return one row per unit, with its earliest location as `node`."""
    return locations.groupBy("unit", "is_paragraph").agg(
        F.min(F.struct("document", "start", "end")).alias("node"),
        F.first("bands").alias("bands"),
    )


def _select_candidates(locations: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Select each colliding unit's first occurrence, plus a segment's repeats in that document.

    A segment is removed entirely from later documents. In its first document, only the windows
    found in an earlier document are removed. That applies to every occurrence, and whitespace
    differences can put the windows at different byte offsets in each.
    """
    has_collisions = F.array_size("bands") > 0
    is_segment = ~F.col("is_paragraph")
    first_occurrences = first_occurrences.filter(has_collisions)
    segments = locations.filter(has_collisions & is_segment).drop(
        "is_paragraph", "bands"
    )
    same_doc_repeats = (
        _join_location_lookup(segments, first_occurrences.filter(is_segment), "unit")
        .filter("document = node.document AND start > node.start")
        .withColumn("node", F.struct("document", "start", "end"))
    )
    return first_occurrences.unionByName(
        same_doc_repeats.select(first_occurrences.columns).distinct()
    )


def _with_unit_text(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each unit's UTF-8 text as `quote`. Units are grouped so each document is joined once."""

    def add_unit_texts(text_bytes: Column) -> Column:
        def add_text(unit: Column) -> Column:
            start = unit["node"]["start"]
            end = unit["node"]["end"]
            return unit.withField(
                "quote", F.substring(text_bytes, start + 1, end - start)
            )

        return F.transform("wanted", add_text)

    texts = docs.select(document_key().alias("document"), F.col("text").cast("binary"))
    join_keys = ["id", "digest"]
    return (
        nodes.select("node.document.*", F.struct("*").alias("unit"))
        .groupBy(join_keys)
        .agg(F.collect_list("unit").alias("wanted"))
        .join(texts.select("document.*", "text").dropDuplicates(join_keys), join_keys)
        .select(F.inline(let(F.col("text"), add_unit_texts)))
    )


def _find_repeated_windows(
    segments: DataFrame, min_words: int, materialize: Materializer
) -> DataFrame:
    """Return word windows also found in earlier documents, with the earliest one as `source`."""
    windows = materialize(hash_word_windows(segments, min_words))
    document_bounds = windows.groupBy("digest").agg(
        F.min("document").alias("source"), F.max("document").alias("last")
    )
    shared_digests = materialize(document_bounds.filter("source < last").drop("last"))
    return _join_location_lookup(windows, shared_digests, "digest").filter(
        "source < document"
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Return each document's sorted spans, merging those that overlap or are at most a byte apart."""
    document_window = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        duplicates.select("document", "start", "end", "source")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end + 1)
        .withColumn("span", F.count_if("opens").over(document_window))
        .groupBy("document", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source").alias("of"),
        )
    )
    span = F.struct("start", "end", doc_id_from_key("of").alias("source_id"))
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_list(span)).alias("removed_spans")
    )


def _remove_spans(spans: Column) -> Column:
    def concat_retained_text(text_bytes: Column) -> Column:
        parts = map_retained_spans(
            spans,
            F.length(text_bytes),
            lambda start, length: F.substring(text_bytes, start + 1, length).cast(
                "string"
            ),
        )
        return F.array_join(parts, "")

    return let(F.col("text").cast("binary"), concat_retained_text)
