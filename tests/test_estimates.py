"""Test that sketch-based queries stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from somnolake.feeds import ACTIVITY_FEEDS
from somnolake.quality import queries as quality
from somnolake.reports import queries as reports


def test_approx_distinct_patients(spark, data_dir, database):
    exact = database.sql("""
        SELECT clinic_id, date_trunc('month', appointment_date)::DATE AS month_date,
               count(*), count(DISTINCT patient_id)
        FROM appointments
        WHERE COLUMNS(['appointment_id', 'patient_id', 'clinic_id', 'appointment_date']) NOT NULL
        GROUP BY CUBE (clinic_id, month_date)
    """).fetchall()
    rows = reports.approx_distinct_patients(spark, data_dir).collect()
    actual = {(row.clinic_id, row.month_date): row for row in rows}
    assert len(rows) == len(exact)
    for clinic_id, month, appointment_count, patient_count in exact:
        assert actual[clinic_id, month].total_appointments == appointment_count
        assert actual[clinic_id, month].approx_patients == pytest.approx(
            patient_count, rel=0.05, abs=2
        )


def test_approx_score_quantiles(spark, data_dir, database):
    exact = database.sql("""
        SELECT clinic_id, score, list(value ORDER BY value)
        FROM sleep_studies UNPIVOT (value FOR score IN (ahi_score, odi_score, spo2_nadir))
        WHERE study_id NOT NULL AND lower(trim(status, ' ')) = 'completed' AND NOT isnan(value)
        GROUP BY ALL
    """).fetchall()
    rows = reports.approx_score_quantiles(spark, data_dir).collect()
    actual = {(row.clinic_id, row.score): row for row in rows}
    assert len(rows) == len(exact)
    for clinic_id, score, values in exact:
        row, tolerance = actual[clinic_id, score], 0.01 * len(values) + 1
        assert row.value_count == len(values)
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            first_rank = bisect_left(values, value) + 1
            last_rank = bisect_right(values, value)
            assert value in values
            assert (
                first_rank - tolerance
                <= quantile * len(values)
                <= last_rank + tolerance
            )


def test_feed_profile(spark, data_dir, database):
    rows = quality.feed_profile(spark, data_dir).collect()
    actual = {(row.feed, row.column_name): row for row in rows}
    assert len(rows) == sum(len(feed.columns) + 1 for feed in ACTIVITY_FEEDS)
    for feed in ACTIVITY_FEEDS:
        for column, dtype, *_ in database.sql(f"DESCRIBE {feed.name}").fetchall():
            value_sql = f"nullif({column}, 'NaN')" if dtype == "DOUBLE" else column
            max_length_sql = f"max(length({column}))" if dtype == "VARCHAR" else "NULL"
            [(*exact, distinct_count)] = database.sql(
                f"SELECT count(*), count(*) - count({value_sql}), {max_length_sql}, count(DISTINCT {value_sql}) "
                f"FROM {feed.name}"
            ).fetchall()
            row = actual[feed.name, column]
            assert [row.row_count, row.null_count, row.max_length] == exact
            assert row.approx_distinct == pytest.approx(distinct_count, rel=0.06, abs=2)


def test_heavy_keys(spark, data_dir, database):
    [(total,)] = database.sql("SELECT count(*) FROM appointments").fetchall()
    counts = database.sql("""
        SELECT (name, value), count(*)
        FROM appointments UNPIVOT (value FOR name IN (patient_id, clinic_id, clinician_id))
        GROUP BY ALL
    """).fetchall()
    exact = dict(counts)
    rows = quality.heavy_keys(spark, data_dir).collect()
    estimates = {(row.column_name, row.value): row.approx_rows for row in rows}
    assert len(estimates) == len(rows)
    assert {key for key, count in counts if count >= 0.01 * total} <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * total
        assert estimate == pytest.approx(exact[key], abs=0.005 * total)
