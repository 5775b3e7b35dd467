"""Edge-case tests for column expressions. Contact details are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from hashlib import md5, sha256

from pyspark.sql import functions as F

from somnolake.functions import clinical, dates, measures, text
from somnolake.operators.frames import literal_frame
from somnolake.plans.staging import stage_patients
from tests.support.files import extract_of


def apply(spark, column_fn, arg_types, *cases):
    """Evaluate a column function for each case, given as one argument or a tuple of arguments."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    schema = ", ".join(
        f"argument{i} {dtype}" for i, dtype in enumerate(arg_types.split())
    )
    df = literal_frame(spark, rows, schema)
    return [
        value for (value,) in df.select(column_fn(*map(F.col, df.columns))).collect()
    ]


def test_text_normalization_lowercases_and_trims_only_spaces(spark):
    normalized = apply(spark, text.folded, "string", "  ÉTÉ ", "\tA\n", " ", None)
    assert normalized == ["été", "\ta\n", "", None]


def test_full_name_is_null_when_a_part_is_null(spark):
    names = apply(
        spark, text.full_name, "string string", ("Ana", "Lee"), ("Ana", None), ("", "")
    )
    assert names == ["Ana Lee", None, " "]


def test_surrogate_key_is_md5_of_utf8_id(spark):
    keys = apply(spark, text.surrogate_key, "string", "Süd 1", None)
    assert keys == [md5("Süd 1".encode()).hexdigest(), None]


def test_email_hash_ignores_case_and_padding(spark):
    hashes = apply(spark, text.email_hash, "string", " Ana@Example.org ", None)
    assert hashes == [sha256(b"ana@example.org").hexdigest(), None]


def test_phone_hash_uses_only_ascii_digits(spark):
    hashes = apply(
        spark, text.phone_hash, "string", "+1 (555) 010-0000 x7", "n/a ٣", None
    )
    assert hashes == [
        sha256(b"155501000007").hexdigest(),
        sha256(b"").hexdigest(),
        None,
    ]


def test_severity_category_lower_bounds_are_inclusive(spark):
    scores = [None, -1.0, 4.9, 5.0, 14.9, 15.0, 29.9, 30.0]
    expected = [
        "unknown",
        "normal",
        "normal",
        "mild",
        "mild",
        "moderate",
        "moderate",
        "severe",
    ]
    assert apply(spark, clinical.severity_category, "double", *scores) == expected


def test_follow_up_period_includes_day_30(spark):
    flags = apply(spark, clinical.within_follow_up_period, "int", 0, 30, 31, None)
    assert flags == [True, True, False, False]


def test_age_is_calendar_year_difference(spark):
    cases = (date(2000, 12, 31), date(2001, 1, 1)), (date(2030, 1, 1), date(2025, 1, 1))
    assert apply(spark, dates.age_in_years, "date date", *cases) == [1, -5]


def test_days_between_counts_calendar_days(spark):
    day = date(2024, 1, 1)
    cases = (
        (day, datetime(2024, 1, 2, 0, 1)),
        (day, datetime(2023, 12, 31, 23, 59)),
        (day, None),
    )
    assert apply(spark, dates.days_between, "date timestamp_ntz", *cases) == [
        1,
        -1,
        None,
    ]


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    assert (
        spark.range(1).select(dates.timestamp_ntz_literal(timestamp)).first()[0]
        == timestamp
    )


def test_rate_rounds_exact_ratio_half_up(spark):
    cases = (1, 32), (57, 800), (50, 101), (0, 0), (2**62, 2**63 - 1)
    rates = apply(spark, measures.rate, "bigint bigint", *cases)
    assert rates == [0.0313, 0.0713, 0.495, None, 0.5]


def test_nan_becomes_null(spark):
    assert apply(spark, measures.without_nan, "double", math.nan, 0.5, None) == [
        None,
        0.5,
        None,
    ]


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        df = spark.range(0, 100_001, numPartitions=num_partitions)
        assert df.agg(measures.money_sum(F.lit(0.1))).first()[0] == 10_000.1


def test_money_sum_is_exact_beyond_double_precision(spark):
    amount = F.expr("CASE id WHEN 0 THEN 2e12 WHEN 101 THEN -2e12 ELSE 1e-4 END")
    total_df = spark.range(0, 102, numPartitions=1).agg(measures.money_sum(amount))
    assert total_df.first()[0] == 0.01
    assert spark.range(2).agg(measures.money_sum(F.lit(1e300))).first()[0] == 2e300


def test_case_conversion_ignores_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        patient = {"patient_id": "P1", "email": "IRÈNE@X.ORG", "gender": "indéfini"}
        staged_df = stage_patients(extract_of(spark, "patients", patient)).select(
            "email", "gender"
        )
        assert staged_df.collect() == [("irène@x.org", "INDÉFINI")]
        assert staged_df.dtypes == [("email", "string"), ("gender", "string")]
        assert apply(spark, text.folded, "string", "IRÈNE") == ["irène"]
    finally:
        locale.setDefault(original_locale)
