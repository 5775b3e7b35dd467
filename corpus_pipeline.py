"""Turn raw documents into packed training sequences using five `somnolake.llm` stages.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last preserve their input columns, including arbitrary extra ones. Every stage processes text
without truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm.mixing import assign_cyclic_weights, mix_sources
from somnolake.llm.near_duplicates import drop_near_duplicates
from somnolake.llm.packing import pack_documents, explode_packed_pieces
from somnolake.llm.quality import drop_low_quality
from somnolake.llm.queries import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHT_CYCLE,
    quality_model,
    read_table,
)
from somnolake.llm.repeated_lines import remove_repeated_lines
from somnolake.llm.steps import materialize_result, written_steps
from somnolake.session import start_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the tables in `sf_dir`.

    Null text is scored as empty, the threshold is inclusive, and duplicates get the same result.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document and recompute `n_chars` for changed rows.

    No rows are dropped, null and empty texts are unchanged, and duplicate rows get the same result.
    Exact copies of an earlier document become empty and are deduplicated by the next stage.
    """
    row_without_text = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    updated_length = F.when(F.array_size("removed_blocks") > 0, F.length("text"))
    n_chars = F.coalesce(updated_length, "row.n_chars")
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return deduped_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group; null ids sort last.

    Null and empty texts form one group, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match cyclic source weights 5, 2, 1, 5, ...

    A null source sorts last. Null and empty texts have zero weight, and duplicate rows are sampled
    identically.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the pieces with their token ids.

    Null or empty text yields only the end token, and each duplicate row is packed separately.
    """
    return explode_packed_pieces(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, mix, pack = (stage for _, stage in STAGES)
    with written_steps(spark) as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = materialize_result(mix(spark, docs, sf_dir))
    return pack(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write its packed pieces."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder to write to")
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
