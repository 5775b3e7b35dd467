"""A skew-aware join matches a plain join while distributing hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from somnolake.operators.components import connected_components
from somnolake.operators.frames import join_null_safe
from somnolake.operators.skew import SALTS_PER_TASK
from somnolake.operators.spread import KeyDistribution, skew_aware_join
from somnolake.session import get_shuffle_partitions
from tests.support.compare import assert_same_rows
from tests.support.plans import get_max_partition_share, get_physical_plan

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

KEYS = ["k", "pair"]


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("k")
    return spark.range(3000, numPartitions=2).select(
        "id", key, F.struct(key).alias("pair")
    )


def make_key_counts_df(spark):
    return make_skewed_df(spark).filter("id < 1500").groupBy(KEYS).count()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.usefixtures("plain_shuffles")
def test_matches_plain_join_with_balanced_partitions(spark, how):
    df = make_skewed_df(spark).selectExpr(
        "*", "1 AS _spread", "2 AS _right_k", "3 AS `a.b`"
    )
    joined_df = skew_aware_join(
        df, make_key_counts_df(spark), KEYS, how, apart_by=["id"]
    )
    assert joined_df.columns[:6] == df.columns
    assert_same_rows(
        joined_df, join_null_safe(df, make_key_counts_df(spark), KEYS, how)
    )
    assert get_max_partition_share(joined_df) < 0.3


def test_small_table_is_still_broadcast(spark, folder):
    joined_df = skew_aware_join(
        make_skewed_df(spark), folder.keep(make_key_counts_df(spark)), KEYS, "left"
    )
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_replication_is_bounded_by_partition_count_with_many_hot_keys(spark):
    long_tail_df = spark.range(1, 200_000).select(F.floor(F.log(1.3, "id")).alias("k"))
    hashes_by_salt_count = KeyDistribution.find(long_tail_df, ["k"]).hashes_by_parts
    num_replicas = sum(
        num_salts * len(hashes) for num_salts, hashes in hashes_by_salt_count.items()
    )
    assert len(
        hashes_by_salt_count
    ) > 1 and num_replicas <= 2 * SALTS_PER_TASK * get_shuffle_partitions(spark)

    uniform_df = spark.range(200_000).select((F.col("id") % 1000).alias("k"))
    assert (
        KeyDistribution.find(uniform_df, ["k"])
        == KeyDistribution.find(uniform_df.limit(0), ["k"])
        == KeyDistribution({})
    )


def test_rejects_full_join_and_key_type_mismatch_even_without_skew(spark):
    with pytest.raises(ValueError, match="once per part"):
        KeyDistribution({}).join(
            make_skewed_df(spark), make_key_counts_df(spark), KEYS, "full"
        )
    with pytest.raises(TypeError, match="k:int"):
        KeyDistribution({}).join(
            make_skewed_df(spark), make_key_counts_df(spark).selectExpr("int(k)"), ["k"]
        )


def test_join_respects_key_collation(spark):
    df = spark.range(500).selectExpr("id", "'Web' COLLATE UTF8_LCASE AS k")
    lookup_df = spark.sql("SELECT 'web' COLLATE UTF8_LCASE AS k")
    assert skew_aware_join(df, lookup_df, ["k"], apart_by=["id"]).count() == 500


@pytest.mark.usefixtures("plain_shuffles")
def test_connected_components_with_high_degree_nodes(spark):
    edges_df = spark.range(2, 2000).selectExpr("id % 2 AS a", "id AS b")
    assert_same_rows(
        connected_components(edges_df), [(node, node % 2, 1000) for node in range(2000)]
    )
