"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

A shared run of lines (see `hash_line_runs`) marks two documents as overlapping. Each pair's line
hashes are aligned by patience diff, and the aligned blocks are removed from the later document. The
first pass compares a document with the earliest document containing each of its runs, which handles
exact duplicates and most other cases. A diff preserves order, though, so it can miss a moved or
repeated run. Such a run is compared with the other earlier documents that contain it, more of them
in each pass, until it is removed or no candidates remain. The texts are shuffled only once, to join
them to their removed blocks.

One document, such as an anthology, can overlap very many later ones. An earlier document's hashes
are therefore split into pages, and in the first pass a pair fetches only the pages with its runs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from somnolake.llm.line_runs import hash_line_runs
from somnolake.llm.patience import patience_matches
from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.llm.texts import (
    WHITE_SPACE,
    map_retained_spans,
    document_key,
    doc_id_from_key,
    let,
    join_document_results,
)
from somnolake.operators.frames import union_all
from somnolake.operators.spread import skew_aware_join

BLOCKS_TYPE = "array<struct<start int, end int, source_id bigint>>"
REMOVED_BLOCKS_SCHEMA = (
    f"document struct<id bigint, digest bigint>, removed_blocks {BLOCKS_TYPE}"
)
RUNS_TYPE = "array<struct<run bigint, occurrences bigint, start int, end int>>"
PROGRESS_SCHEMA = f"{REMOVED_BLOCKS_SCHEMA}, uncut {RUNS_TYPE}"
DOCUMENTS_PER_BATCH = 1024
LINES_PER_PAGE = 128
GROWTH_PER_PASS = 16

Block = tuple[int, int, int | None]


def remove_repeated_lines(
    docs: DataFrame, rare_count: int = 100, min_block_chars: int = 40
) -> DataFrame:
    """Return all rows, with duplicate blocks removed from `text` and listed in `removed_blocks`.

    A block is a zero-based line range [`start`, `end`) and the `source_id` of the earlier document
    that also contains it. Lines are trimmed before comparison, and blank lines are removed only
    when they fall inside a block.

    Any block that a patience diff aligns with an earlier document is removed, regardless of its
    frequency. Blocks under `min_block_chars` characters may match by chance, so they are kept
    unless they span the whole document. A run with at most `rare_count` occurrences is compared
    with all its remaining candidates in one pass, and a more frequent run over several. This
    affects performance only, never the resulting text.

    Texts of any length are aligned in full. Null and empty texts are unchanged, and an exact
    duplicate becomes empty. Repeats within a document are kept. Documents are ordered by ascending
    id, nulls last; duplicate rows count as one document and get the same result (see
    `texts.document_key`). Other columns pass through, except that an existing `removed_blocks` is
    replaced. Empty input produces empty output.
    """
    if rare_count < 1:
        raise ValueError("rare_count must be at least 1")
    with written_steps(docs.sparkSession) as materialize:
        duplicate_blocks = materialize_result(
            _find_duplicate_blocks(
                materialize(_build_line_outlines(docs)),
                rare_count,
                min_block_chars,
                materialize,
            )
        )
    blocks = F.col("removed_blocks")
    return join_document_results(docs, duplicate_blocks).withColumns(
        {
            "text": F.when(blocks.isNull(), F.col("text")).otherwise(
                _remove_blocks(blocks)
            ),
            "removed_blocks": F.coalesce(blocks, F.array().cast(BLOCKS_TYPE)),
        }
    )


def _build_line_outlines(docs: DataFrame) -> DataFrame:
    """Return the `number`, `hash` and `chars` of each document's non-blank `lines`."""

    def describe_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    lines = F.filter(
        F.transform(trimmed, describe_line), lambda line: line["chars"] > 0
    )
    outlines = docs.where("text <> ''").select(
        document_key().alias("document"), lines.alias("lines")
    )
    return outlines.dropDuplicates(["document"])


def _find_duplicate_blocks(
    outlines: DataFrame,
    rare_count: int,
    min_block_chars: int,
    materialize: Materializer,
) -> DataFrame:
    """Compute `removed_blocks`, iterating until each repeated run is removed or out of candidates."""

    def run_alignment_pass(progress: DataFrame, pairs: DataFrame) -> DataFrame:
        return materialize(
            _merge_aligned_blocks(
                progress, _aligned_blocks(outlines, materialize(pairs), min_block_chars)
            )
        )

    runs = materialize(hash_line_runs(outlines, min_block_chars))
    repeated_runs = materialize(_find_repeated_runs(runs, materialize))
    progress = repeated_runs.groupBy("document").agg(
        F.array().cast(BLOCKS_TYPE).alias("removed_blocks"),
        F.collect_list(F.struct("run", "occurrences", "start", "end")).alias("uncut"),
    )
    progress = run_alignment_pass(
        progress, _build_document_pairs(repeated_runs, parts=1)
    )

    finished, bucket_range = [], range(rare_count)
    while True:
        has_more_candidates = F.exists(
            "uncut", lambda run: run["occurrences"] > bucket_range.start
        )
        finished.append(progress.where(~has_more_candidates))
        progress = progress.where(has_more_candidates)
        if progress.isEmpty():
            return (
                union_all(finished)
                .where(F.array_size("removed_blocks") > 0)
                .drop("uncut")
            )
        candidates = _find_candidate_sources(runs, progress, bucket_range, materialize)
        progress = run_alignment_pass(
            progress,
            _build_document_pairs(candidates, parts=bucket_range.stop // rare_count),
        )
        bucket_range = range(bucket_range.stop, bucket_range.stop * GROWTH_PER_PASS)


def _find_repeated_runs(runs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return removable runs, each with its earliest document and its `low` and `high` there."""
    run_stats = runs.groupBy("run").agg(
        F.count("*").alias("occurrences"),
        F.min(F.struct(F.col("document").alias("earlier"), "low", "high")).alias(
            "first"
        ),
    )
    shared_runs = materialize(
        run_stats.where("occurrences > 1").select("run", "occurrences", "first.*")
    )
    blocks = runs.where("is_block").select("document", "run", "start", "end")
    return skew_aware_join(blocks, shared_runs, ["run"], apart_by=["document"]).where(
        "earlier < document"
    )


def _find_candidate_sources(
    runs: DataFrame, progress: DataFrame, turns: range, materialize: Materializer
) -> DataFrame:
    """Return this pass's earlier source documents for each pending run, with full line ranges.

    Each source hashes to one bucket, numbered below the run's occurrence count. `turns` is the
    range of buckets to process in this pass.
    """
    pending_runs = progress.select("document", F.inline("uncut")).where(
        F.col("occurrences") > turns.start
    )
    locations = runs.selectExpr("run", "document AS earlier", "line_count - 1 AS high")
    counts = pending_runs.select("run", "occurrences").distinct()
    bucket = F.pmod(F.xxhash64("earlier"), F.col("occurrences"))
    sources = materialize(
        skew_aware_join(locations, counts, ["run"], apart_by=["earlier"])
        .where(bucket.between(turns.start, turns.stop - 1))
        .select("run", "earlier", F.lit(0).alias("low"), "high")
        .distinct()
    )
    pending_keys = pending_runs.select("document", "run").distinct()
    return skew_aware_join(pending_keys, sources, ["run"], apart_by=["document"]).where(
        "earlier < document"
    )


def _build_document_pairs(candidates: DataFrame, parts: int) -> DataFrame:
    """Pair each `later` document with its `earlier` sources' pages, bucketed by source into parts."""
    pages = F.sequence(
        *(F.floor(F.col(bound) / LINES_PER_PAGE) for bound in ("low", "high"))
    )
    return candidates.select(
        F.col("document").alias("later"),
        F.pmod(F.hash("earlier"), F.lit(parts)).alias("part"),
        "earlier",
        F.explode(pages.cast("array<int>")).alias("page"),
    ).distinct()


def _aligned_blocks(
    outlines: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Diff document pairs, streaming each later outline followed by one part of its sources."""
    schema = to_arrow_schema(StructType.fromDDL(REMOVED_BLOCKS_SCHEMA))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows_chunked(batch))
        results = (
            {"document": later, "removed_blocks": blocks}
            for (later, _), group in groupby(rows, itemgetter("later", "part"))
            if (
                blocks := _trim_overlaps(
                    _find_common_blocks(next(group), group, min_block_chars)
                )
            )
        )
        return _to_record_batches(results, schema)

    def paginate(hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(LINES_PER_PAGE)
        )
        return F.transform(starts, lambda start: F.slice(hashes, start, LINES_PER_PAGE))

    numbered_pages = F.posexplode(let(F.col("lines.hash"), paginate)).alias(
        "page", "hash"
    )
    pages = outlines.select(F.col("document").alias("earlier"), numbered_pages)
    source_pages = skew_aware_join(
        pairs, pages, ["earlier", "page"], apart_by=["later"]
    )
    targets = outlines.selectExpr(
        "document AS later", "lines.number", "lines.hash", "lines.chars"
    )
    partition_keys = pairs.select("later", "part").distinct()
    return (
        union_all([partition_keys.join(targets, "later", "left"), source_pages])
        .repartition("later", "part")
        .sortWithinPartitions("later", "part", F.asc_nulls_first("earlier"), "page")
        .withColumn("source_id", doc_id_from_key("earlier"))
        .mapInArrow(align_partition, REMOVED_BLOCKS_SCHEMA)
    )


def _merge_aligned_blocks(progress: DataFrame, aligned: DataFrame) -> DataFrame:
    """Merge aligned blocks into `removed_blocks` and drop the runs they cover from `uncut`."""
    schema = to_arrow_schema(StructType.fromDDL(PROGRESS_SCHEMA))

    def update_row(row: dict) -> dict:
        all_blocks = chain(row["removed_blocks"], *(row["found"] or []))
        blocks = _trim_overlaps(
            map(itemgetter("start", "end", "source_id"), all_blocks)
        )
        return row | {
            "removed_blocks": blocks,
            "uncut": _filter_uncovered_runs(row["uncut"], blocks),
        }

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows_chunked(batch))
        return _to_record_batches(map(update_row, rows), schema)

    new_blocks = aligned.groupBy("document").agg(
        F.sort_array(F.collect_list("removed_blocks")).alias("found")
    )
    return progress.join(new_blocks, "document", "left").mapInArrow(
        update_partition, PROGRESS_SCHEMA
    )


def _filter_uncovered_runs(runs: Iterable[dict], blocks: Iterable[Block]) -> list[dict]:
    """Return the runs not fully covered by `blocks`, which must be sorted and disjoint."""
    starts, ends = [0], [0]
    for start, end, _ in blocks:
        if start == ends[-1]:
            ends[-1] = end
        else:
            starts.append(start)
            ends.append(end)
    return [
        run for run in runs if ends[bisect_right(starts, run["start"]) - 1] < run["end"]
    ]


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, DOCUMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _iter_rows_chunked(batch: pa.RecordBatch, count: int = 64) -> Iterator[dict]:
    for offset in range(0, len(batch), count):
        yield from batch.slice(offset, count).to_pylist()


def _find_common_blocks(
    target: dict, pages: Iterable[dict], min_block_chars: int
) -> Iterator[Block]:
    """Yield contiguous blocks of aligned lines. Only lines present on both sides are diffed."""
    positions_by_hash = defaultdict(list)
    for pos, line_hash in enumerate(target["hash"]):
        positions_by_hash[line_hash].append(pos)
    min_chars = min(min_block_chars, sum(target["chars"]))

    for (_, source_id), source_pages in groupby(
        pages, itemgetter("earlier", "source_id")
    ):
        numbered = (
            enumerate(page["hash"], page["page"] * LINES_PER_PAGE)
            for page in source_pages
        )
        common = {
            pos: line_hash
            for pos, line_hash in chain.from_iterable(numbered)
            if line_hash in positions_by_hash
        }
        source_positions, source_hashes = list(common), list(common.values())
        target_positions = sorted(
            pos
            for line_hash in set(source_hashes)
            for pos in positions_by_hash[line_hash]
        )
        matches = patience_matches(
            [target["hash"][pos] for pos in target_positions], source_hashes
        )
        offsets = (
            (
                target_positions[i],
                (target_positions[i] - match_index, source_positions[j] - match_index),
            )
            for match_index, (i, j) in enumerate(matches)
        )
        for _, run in groupby(offsets, itemgetter(1)):
            positions = [pos for pos, _ in run]
            if sum(target["chars"][pos] for pos in positions) >= min_chars:
                yield target["number"][positions[0]], target["number"][
                    positions[-1]
                ] + 1, source_id


def _trim_overlaps(blocks: Iterable[Block]) -> list[Block]:
    """Sort the blocks and trim any lines already covered by a preceding block."""
    disjoint_blocks, covered_end = [], 0
    for start, end, source_id in sorted(
        blocks, key=lambda block: (block[0], -block[1])
    ):
        if end > covered_end:
            disjoint_blocks.append((max(start, covered_end), end, source_id))
            covered_end = end
    return disjoint_blocks


def _remove_blocks(blocks: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        segments = map_retained_spans(
            blocks,
            F.array_size(lines),
            lambda start, length: F.slice(lines, start + 1, length),
        )
        return F.array_join(F.flatten(segments), "\n")

    return let(F.split("text", "\n"), join_retained_lines)
