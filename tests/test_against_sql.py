"""Test every query that has a SQL equivalent against its reference SQL."""

from __future__ import annotations

import pytest

from somnolake.cli import discover_queries
from somnolake.feeds import FEEDS, REFERENCE_FEEDS
from somnolake.plain_sql import load_sql, list_statement_names
from somnolake.plans import queries as plans
from somnolake.plans.mart import AMOUNT_COLUMNS, COUNT_COLUMNS
from somnolake.plans.schemas import MART
from somnolake.streaming import queries as streaming
from tests.support.brute_force import load_files_sequentially
from tests.support.compare import assert_matches_sql, open_duckdb
from tests.support.files import write_data_folder
from tests.support.plans import assert_scalable

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_statement_names()))

# This query only collects IDs into fixed-size blocks, so the arrays are bounded.
SCALABILITY_EXEMPTIONS = {
    "patient_duplicate_candidates": "a group gathered into one value"
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_and_has_scalable_plans(
    spark, data_dir, database, written_plans, name
):
    result_df = QUERIES[name](spark, data_dir)
    for plan in written_plans:
        assert_scalable(plan, but_for=SCALABILITY_EXEMPTIONS.get(name))
    assert_scalable(result_df)
    assert_matches_sql(result_df, database, load_sql(name))


def test_streaming_mart_matches_batch_mart(spark, data_dir, database):
    assert_matches_sql(
        streaming.stream_refresh(spark, data_dir), database, load_sql(MART)
    )


def test_mart_from_files_matches_brute_force_load(spark, data_dir, tmp_path):
    reference_dir = write_data_folder(
        tmp_path, **load_files_sequentially(data_dir).tables
    )
    mart_df = plans.files_to_checked_mart(spark, data_dir)
    assert_matches_sql(mart_df, open_duckdb(reference_dir), load_sql(MART))


def test_latest_versions_mart_matches_mart_from_deduplicated_tables(
    spark, data_dir, database
):
    for name, feed in FEEDS.items():
        recency_columns = ["updated_at"] * (name == "patients") + ["received_at"] * (
            feed not in REFERENCE_FEEDS
        )
        tiebreakers = [
            f"nullif({field.name}, 'NaN')" if field.type == "double" else field.name
            for field in feed.fields
        ]
        order_by = ", ".join(
            f"{column} DESC NULLS LAST" for column in recency_columns + tiebreakers
        )
        database.execute(
            f"CREATE OR REPLACE TABLE {name} AS "
            f"SELECT DISTINCT ON ({feed.key}) * FROM {name} ORDER BY {order_by}"
        )
    assert_matches_sql(
        plans.mart_latest_versions(spark, data_dir), database, load_sql(MART)
    )


def test_incremental_refresh_matches_diff_of_full_builds(spark, data_dir, database):
    database.execute(f"CREATE TABLE new_mart AS {load_sql(MART)}")
    for table in ("patients", "appointments", "sleep_studies", "billing"):
        database.execute(f"DELETE FROM {table} WHERE received_at >= '2024-12-01'")
    database.execute(f"CREATE TABLE old_mart AS {load_sql(MART)}")
    change_condition = " OR ".join(
        f"round(o.{name}, 4) <> round(n.{name}, 4)"
        for name in COUNT_COLUMNS + AMOUNT_COLUMNS
    )
    diff_sql = f"""
        SELECT *, ifnull((
            SELECT any_value(if({change_condition}, 'changed', 'same')) FROM old_mart AS o
            WHERE o.clinic_id = n.clinic_id AND o.month_date IS NOT DISTINCT FROM n.month_date
        ), 'added') AS change
        FROM new_mart AS n
    """
    assert_matches_sql(
        plans.mart_incremental_refresh(spark, data_dir), database, diff_sql
    )
