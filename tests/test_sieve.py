"""KeyBloomFilter matches a plain semi-join or anti-join, even when the filter is saturated."""

from __future__ import annotations

import pytest

from somnolake.operators import sieve
from somnolake.operators.frames import literal_frame
from somnolake.operators.sieve import KeyBloomFilter
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("words", "count"), [(sieve.MAX_WORDS, 50), (2, 50), (1, 500), (1, 0)]
)
def test_pick_and_drop_are_exact_at_any_saturation(
    spark, folder, monkeypatch, words, count
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    keys = [f"K{i}" for i in range(count)]
    records = (
        list(enumerate([None, "", "k1", "K1 ", *(f"K{n}" for n in range(1, 600))])) * 2
    )
    df = literal_frame(spark, records, "place int, k string")
    keys_df = literal_frame(spark, [(key,) for key in (*keys, *keys, None)], "k string")
    bloom_filter = KeyBloomFilter.of(keys_df, "k", folder)
    assert_same_rows(
        bloom_filter.pick(df), [record for record in records if record[1] in keys]
    )
    assert_same_rows(
        bloom_filter.drop(df), [record for record in records if record[1] not in keys]
    )


def test_key_type_mismatch_causes_no_false_negatives(spark, folder):
    df = literal_frame(spark, [("1",), ("7",), (None,)], "id string")
    bloom_filter = KeyBloomFilter.of(spark.range(3), "id", folder)
    assert_same_rows(bloom_filter.pick(df), [("1",)])
    assert_same_rows(bloom_filter.drop(df), [("7",), (None,)])
