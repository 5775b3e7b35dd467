"""Weighted rows, where one row represents several identical rows.

Joining facts to a dimension with duplicate ids causes fan-out. Storing the multiplicity in a
weight column lets counts and checks run on one row per fact; the duplicates are materialized
only when a table is output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.session import get_shuffle_partitions

WEIGHT_COLUMN = "_copies"
MAX_WEIGHT_PER_CHUNK = 4096


def weight(df: DataFrame) -> Column:
    """Return the weight column, or a literal 1 if the DataFrame is unweighted."""
    return (
        F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.lit(1).cast("bigint")
    )


def sum_weights(df: DataFrame) -> DataFrame:
    """Sum the signed weights of each distinct row, dropping rows that net to zero."""
    totals = df.groupBy(df.drop(WEIGHT_COLUMN).columns).agg(
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)
    )
    return totals.filter(F.col(WEIGHT_COLUMN) != 0)


def negate_weights(df: DataFrame) -> DataFrame:
    """Negate the weight of each row."""
    return df.withColumn(WEIGHT_COLUMN, -weight(df))


def expand_weights_balanced(df: DataFrame) -> DataFrame:
    """Rebalance across tasks, then run `expand_weights`. Suits inputs with few weighted rows."""
    return (
        expand_weights(rebalance_weighted_rows(df))
        if WEIGHT_COLUMN in df.columns
        else df
    )


def rebalance_weighted_rows(df: DataFrame) -> DataFrame:
    """Split large weights into chunks and repartition to spread the expansion across tasks."""
    return _split_weights(df).repartition(get_shuffle_partitions(df.sparkSession))


def expand_weights(df: DataFrame) -> DataFrame:
    """Replicate each row by its weight, in chunks to avoid building large arrays."""
    if WEIGHT_COLUMN not in df.columns:
        return df
    copies = F.explode(F.array_repeat(F.lit(True), F.col(WEIGHT_COLUMN).cast("int")))
    return _split_weights(df).withColumn(WEIGHT_COLUMN, copies).drop(WEIGHT_COLUMN)


def _split_weights(df: DataFrame) -> DataFrame:
    remaining = F.explode(
        F.sequence(F.col(WEIGHT_COLUMN), F.lit(1), F.lit(-MAX_WEIGHT_PER_CHUNK))
    )
    chunk_weight = F.least(WEIGHT_COLUMN, F.lit(MAX_WEIGHT_PER_CHUNK))
    return df.withColumn(WEIGHT_COLUMN, remaining).withColumn(
        WEIGHT_COLUMN, chunk_weight
    )
