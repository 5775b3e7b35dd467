"""Test the generic operators against naive reference implementations, with and without hot keys."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations, pairwise
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from somnolake.operators import timeline
from somnolake.operators.components import connected_components
from somnolake.operators.frames import join_null_safe, literal_frame
from somnolake.operators.latest import latest_per_key
from somnolake.operators.layout import (
    range_partition_and_sort,
    collect_distinct_months,
    month_range_filter,
    with_row_index,
)
from somnolake.operators.next_day import next_day_by_heats, next_day_by_window
from somnolake.operators.similarity import find_similar_text_pairs
from somnolake.operators.skew import HotKeys, salted_join
from somnolake.operators.weights import (
    WEIGHT_COLUMN,
    expand_weights,
    rebalance_weighted_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_max_partition_share

KEYS = ["hot"] * 6 + [None] * 3 + list("abcdefgh")
HOT_KEY_CASES = [(), ("hot",), ("hot", None), ("absent", "a")]


def nulls_last(row):
    return [(value is None, value or 0) for value in row]


def test_hot_keys_are_detected_from_sample(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).when(row_id % 3 == 1, row_id)
    assert set(HotKeys.find(spark.range(300_000).withColumn("k", key), "k").values) == {
        -1,
        None,
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = literal_frame(
        spark, [(key, n % 5) for n, key in enumerate(KEYS * 9)], "k string, n int"
    )
    lookup_df = literal_frame(
        spark, [("hot", 1), ("a", 2), (None, 3)], "k string, value int"
    )
    joined_df = salted_join(skewed_df, lookup_df, HotKeys("k", ("hot", None), 7), how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="once per part"):
        salted_join(spark.range(1), spark.range(1), HotKeys("id", (0,), 2), "full")


def test_null_safe_join_matches_null_keys(spark):
    left_df = literal_frame(spark, [(None,), ("a",)], "k string")
    right_df = literal_frame(spark, [(None, 1), ("", 2)], "k string, value int")
    assert_same_rows(
        join_null_safe(left_df, right_df, ["k"], "left"), [(None, 1), ("a", None)]
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES, ids=str)
def test_window_measures(spark, hot):
    rng = Random(1)
    rows = [(rng.choice(KEYS), ts, rng.choice([ts] + [None] * 30)) for ts in range(400)]
    expected = []
    for key in set(KEYS):
        key_rows = [row for row in rows if row[0] == key]
        times = [None, *(row[1] for row in key_rows), None]
        last_value = None
        for row_number, row in enumerate(key_rows, start=1):
            last_value = last_value if row[2] is None else row[2]
            expected.append(
                (
                    *row,
                    times[row_number - 1],
                    times[row_number + 1],
                    last_value,
                    row_number,
                )
            )

    measures = {
        "before": timeline.lag_struct("at"),
        "after": timeline.lead_struct("at"),
        "known": timeline.last_non_null(F.col("value")),
        "number": timeline.row_number_in_key(),
    }
    df = literal_frame(
        spark, rng.sample(rows, len(rows)), "k string, at int, value int"
    )
    windowed_df = timeline.with_window_measures(
        df, HotKeys("k", hot, 16), ["at"], measures
    )
    actual_df = windowed_df.select(
        *df.columns, "before.at", "after.at", "known", "number"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, small_keys_are_hot, forward):
    rng = Random(2)
    times = [None, *range(25)]
    rows = [(rng.choice(KEYS), rng.choice(times)) for _ in range(150)]
    events = [(rng.choice(KEYS), rng.choice(times), event_id) for event_id in range(60)]

    def find_match(key, ts):
        sign = -1 if forward else 1
        key_events = (
            []
            if None in (key, ts)
            else [e for e in events if e[0] == key and e[1] is not None]
        )
        candidates = [
            (sign * time, event_id)
            for _, time, event_id in key_events
            if sign * time <= sign * ts
        ]
        return max(candidates, default=(None, None))[1]

    left_df = literal_frame(spark, rows, "k string, at int")
    right_df = literal_frame(spark, events, "k string, time int, number int")
    joined_df = timeline.as_of_join(
        left_df, right_df, "k", "at", "time", into="event", forward=forward
    )
    assert_same_rows(
        joined_df.select("k", "at", "event.number"),
        [(*r, find_match(*r)) for r in rows],
    )


@pytest.mark.parametrize("next_day", [next_day_by_window, next_day_by_heats])
def test_next_day_handles_ties_duplicates_and_nulls(spark, next_day):
    rng = Random(3)
    choices = KEYS, [None, 1, 2, 5, 9], [None, 1, 2], [None, -1, 0]
    rows = [tuple(map(rng.choice, choices)) for _ in range(500)]
    expected = []
    for key in set(KEYS):
        key_rows = sorted((row[1:] for row in rows if row[0] == key), key=nulls_last)
        expected += [
            (key, *row, next_row[0]) for row, next_row in pairwise([*key_rows, (None,)])
        ]

    df = literal_frame(spark, rows, "k string, day int, a int, b int")
    assert_same_rows(next_day(df, "k", "day", ["a", "b"]), expected)


def test_weighted_rows_expand_to_exact_counts_in_balanced_partitions(spark):
    weights = {"one": 1, "piece": 4096, "more": 4097, "flood": 200_000}
    weighted_df = literal_frame(
        spark, list(weights.items()), f"name string, {WEIGHT_COLUMN} bigint"
    )
    expanded_df = expand_weights(rebalance_weighted_rows(weighted_df))
    assert dict(expanded_df.groupBy("name").count().collect()) == weights
    assert get_max_partition_share(expanded_df) < 0.2


def test_latest_per_key_breaks_ties_on_remaining_columns(spark):
    rows = [
        ("a", 9.0, 1),
        ("a", 1.0, 2),
        ("a", 9.0, None),
        ("b", float("nan"), 1),
        ("b", -1.0, 1),
        (None, 1.0, 3),
    ]
    df = literal_frame(spark, rows * 2, "k string, value double, at int")
    assert_same_rows(latest_per_key(df, "k", ["at"]), [("a", 1.0, 2), ("b", -1.0, 1)])


def test_connected_components_handles_chains_hubs_and_self_loops(
    spark, small_keys_are_hot
):
    chain = Random(4).sample(range(100, 250), 150)
    components = [chain, list(range(300, 360)), [1, 2, 3]]
    edges = [
        *pairwise(chain),
        *((359, leaf) for leaf in components[1]),
        (1, 2),
        (2, 1),
        (3, 1),
        (7, 7),
    ]
    actual_df = connected_components(literal_frame(spark, edges, "a int, b int"))
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert_same_rows(actual_df.select("node", "component", "size"), expected)


@pytest.mark.parametrize("max_bucket", [200, 12])
def test_similar_text_pairs_match_brute_force(spark, max_bucket):
    rng = Random(5)
    words = {"".join(rng.choices("abc", k=rng.randrange(8))) for _ in range(120)}
    texts = sorted(words | {f"common {word}" for word in words})
    distances = duckdb.execute(
        "SELECT list_transform(?, lambda pair: levenshtein(pair[1], pair[2]))",
        [[list(pair) for pair in combinations(texts, 2)]],
    ).fetchall()[0][0]

    # DuckDB's levenshtein counts bytes, so add the multibyte character after computing distances.
    texts = [text.replace("c", "😴") for text in texts]
    pairs = zip(combinations(texts, 2), distances, strict=True)
    expected = Counter(
        (frozenset(pair), distance) for pair, distance in pairs if distance <= 2
    )
    rows = [*((1, text) for text in texts * 2), (2, "a"), (None, "a"), (1, None)]
    df = literal_frame(spark, rows, "block int, name string")
    actual = find_similar_text_pairs(df, "block", "name", 2, max_bucket).collect()
    assert (
        Counter((frozenset([r.text_a, r.text_b]), r.distance) for r in actual)
        == expected
    )


def test_range_partitioning_distributes_identical_rows(spark):
    skewed_df = spark.range(0, 8000, numPartitions=16).select(
        (F.col("id") * 0).alias("k")
    )
    assert (
        get_max_partition_share(range_partition_and_sort(skewed_df, ["k"], 8)) <= 0.25
    )


def test_month_range_filter(spark):
    def make_dates_df(*values):
        return literal_frame(spark, [(value,) for value in values], "day date")

    months = collect_distinct_months(make_dates_df(date(2024, 1, 9), None), "day")
    in_months = [date(2024, 1, 1), date(2024, 1, 31), None]
    in_margin = [date(2023, 12, 30), date(2024, 2, 5)]
    df = make_dates_df(*in_months, *in_margin, date(2023, 12, 29), date(2024, 2, 6))
    assert_same_rows(
        df.filter(month_range_filter("day", months, 2, 5)),
        make_dates_df(*in_months, *in_margin),
    )
    assert df.filter(month_range_filter("day", [])).isEmpty()


def test_month_range_filter_stays_compact_and_covers_sparse_months(spark):
    df = literal_frame(
        spark, [(date(year, 7, 31),) for year in range(1900, 9999, 3)], "day date"
    )
    predicate = month_range_filter("day", collect_distinct_months(df, "day"))
    assert len(str(predicate)) < 3000
    assert df.filter(predicate).count() == df.count()


def test_row_index_is_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_row_index(spark.range(500), [F.desc("id")], "place")
    assert_same_rows(indexed_df, [(i, 499 - i) for i in range(500)])
