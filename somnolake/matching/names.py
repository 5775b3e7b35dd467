"""Find likely duplicate registrations by exact birth date and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.text import full_name, lower_case
from somnolake.operators.similarity import find_similar_text_pairs
from somnolake.session import get_shuffle_partitions
from somnolake.storage.folders import Folder, run_with_work_folder

MAX_NAME_EDITS = 2
MAX_IDS_PER_BLOCK = 128
NAME_GROUP_KEY = ["date_of_birth", "name"]


def duplicate_candidates(
    patients: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Return id pairs that match in any staged version, with their minimum edit distance.

    Matching runs on distinct names and ids are joined last, so only actual matches are paired.
    """
    return (
        id_pairs(patients, max_edits)
        .groupBy("patient_id_a", "patient_id_b")
        .agg(F.min("distance").alias("distance"))
    )


def id_pairs(patients: DataFrame, max_edits: int = MAX_NAME_EDITS) -> DataFrame:
    """Return each id pair once per matching name pair, with the names' edit `distance`.

    Ids that share a name and birth date (possibly a placeholder) are split into blocks, and block
    pairs are repartitioned across all tasks. No names or birth dates are left in scratch space.
    """
    spark = patients.sparkSession
    block_pairs = run_with_work_folder(
        spark, lambda work_folder: _block_pairs(patients, max_edits, work_folder)
    )
    return (
        block_pairs.repartition(get_shuffle_partitions(spark))
        .withColumn("id_a", F.explode("ids_a"))
        .withColumn("id_b", F.explode("ids_b"))
        .filter("id_a < id_b OR id_a > id_b AND NOT same_block")
        .select(
            F.least("id_a", "id_b").alias("patient_id_a"),
            F.greatest("id_a", "id_b").alias("patient_id_b"),
            "distance",
        )
    )


def _block_pairs(patients: DataFrame, max_edits: int, work_folder: Folder) -> DataFrame:
    name = full_name(lower_case("first_name"), lower_case("last_name"))
    registrations = work_folder.keep(
        patients.select("patient_id", "date_of_birth", name.alias("name"))
        .dropna()
        .distinct()
    )
    shared_names = work_folder.keep(
        registrations.groupBy(NAME_GROUP_KEY).count().filter("count > 1")
    )
    block = F.pmod(F.xxhash64("patient_id"), F.ceil(F.col("count") / MAX_IDS_PER_BLOCK))
    blocks = work_folder.keep(
        registrations.join(shared_names, NAME_GROUP_KEY, "left")
        .groupBy(
            F.struct(*NAME_GROUP_KEY, F.zeroifnull(block).alias("block")).alias("key")
        )
        .agg(F.collect_list("patient_id").alias("ids"))
        .select("key.*", "ids")
    )

    exact_matches = shared_names.selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    fuzzy_matches = find_similar_text_pairs(
        registrations, "date_of_birth", "name", max_edits, scratch=work_folder
    )
    pairs = fuzzy_matches.unionByName(exact_matches)
    for side in ("a", "b"):
        side_blocks = blocks.toDF(
            "date_of_birth", f"text_{side}", f"block_{side}", f"ids_{side}"
        )
        pairs = pairs.repartition(get_shuffle_partitions(work_folder.spark)).join(
            side_blocks, ["date_of_birth", f"text_{side}"]
        )
    return pairs.filter("text_a <> text_b OR block_a <= block_b").selectExpr(
        "ids_a",
        "ids_b",
        "distance",
        "text_a = text_b AND block_a = block_b AS same_block",
    )
