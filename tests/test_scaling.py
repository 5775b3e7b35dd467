"""Hot keys are distributed across tasks, and jobs avoid recomputing expensive steps."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from somnolake.cli import discover_queries
from somnolake.feeds import FEEDS
from somnolake.matching.names import id_pairs
from somnolake.operators import skew
from somnolake.plain_sql import load_sql
from somnolake.streaming.billing_match import BillingMatch
from tests.support.compare import assert_matches_sql, open_duckdb
from tests.support.files import write_data_folder
from tests.support.plans import get_max_partition_share
from tests.support.small_chain import make_sample_feeds

QUERIES = discover_queries()


@pytest.mark.parametrize("name", ["fct_appointments", "next_appointment"])
@pytest.mark.usefixtures("small_keys_are_hot")
def test_all_hot_keys_are_split_when_max_listed_keys_is_exceeded(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    df = spark.range(1000).select((F.col("id") % 50).alias("k"))
    assert skew.HotKeys.find(df, "k").split(df)[0].isEmpty()
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), open_duckdb(odd_dir), load_sql(name)
    )


def test_name_matching_avoids_skew_on_placeholder_names(spark):
    patients_df = spark.range(1500).selectExpr(
        "string(id) AS patient_id",
        "DATE'1900-01-01' AS date_of_birth",
        "'Unknown' AS first_name",
        "if(id < 1400, 'Patient', 'Patiant') AS last_name",
    )
    pairs_df = id_pairs(patients_df)
    assert pairs_df.count() == pairs_df.distinct().count() == 1500 * 1499 // 2
    assert get_max_partition_share(pairs_df) < 0.25


@pytest.mark.parametrize(
    "differing", ["'same'", "string(id)"], ids=["repeats", "distinct rows"]
)
def test_billing_match_avoids_skew_on_hot_appointment_id(spark, folder, differing):
    batch_df = spark.range(2000).selectExpr(
        "'a' AS appointment_id",
        "DATE'2024-01-01' AS day",
        f"{differing} AS clinic_id",
        f"if(id < 1000, {differing}, NULL) AS billing_id",
        "1D AS amount",
    )
    job = BillingMatch(folder)
    job.match(batch_df, "test.0")
    row_counts = [
        pq.read_metadata(path).num_rows for path in job.table.read().inputFiles()
    ]
    assert sum(row_counts) == 1_000_000
    assert max(row_counts) < 250_000


@pytest.mark.parametrize("name", ["check_not_null", "check_no_future_appointments"])
def test_violation_queries_avoid_skew_on_patient_with_many_versions(
    spark, tmp_path, name
):
    tables = make_sample_feeds()
    invalid_row = {
        **tables["appointments"][0],
        "appointment_date": date(2030, 1, 1),
        "status": None,
    }
    tables["appointments"] += [invalid_row] * 40
    tables["patients"] += tables["patients"][:1] * 5000
    assert (
        get_max_partition_share(
            QUERIES[name](spark, write_data_folder(tmp_path, **tables))
        )
        < 0.25
    )


@pytest.mark.parametrize("name", ["check_suite", "clinic_scoped_export"])
def test_appointment_window_is_computed_once(spark, sample_dir, written_plans, name):
    QUERIES[name](spark, sample_dir)
    assert "".join(written_plans).count("lead(appointment_date") == 1


def test_clinic_filter_is_pushed_down_to_scans(spark, sample_dir, written_plans):
    QUERIES["clinic_slice"](spark, sample_dir, "ST002")
    for feed in ("sleep_studies", "billing"):
        scans = re.findall(rf"FileScan .*{feed}\.parquet.*", "".join(written_plans))
        assert scans and all("EqualTo(clinic_id,ST002)" in scan for scan in scans)


def test_reports_are_sorted_by_month_and_agree_on_clinic_volumes(spark, sample_dir):
    def get_volumes(name, *args):
        rows = QUERIES[name](spark, sample_dir, *args).collect()
        months = [row.month_date or date.max for row in rows]
        assert months == sorted(months)
        return [
            (row.month_date, row.total_appointments) for row in rows if row.month_date
        ]

    assert (
        get_volumes("clinic_slice", "ST002")
        == get_volumes("monthly_trend", "ST002")
        != []
    )
    assert get_volumes("monthly_trend") != get_volumes("monthly_trend", "ST002")


def test_clustered_files_have_non_overlapping_key_ranges(spark, sample_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_by_feed = defaultdict(list)
    for path in QUERIES["clustered_write"](spark, sample_dir).inputFiles():
        feed = FEEDS[path.split("/")[-4]]
        rows = pq.read_table(path, columns=list(feed.cluster_by)).to_pylist()
        keys_by_feed[feed.name].append(
            [[(v is not None, v) for v in row.values()] for row in rows]
        )
    assert set(keys_by_feed) == {"appointments", "sleep_studies", "billing"}
    for keys_per_file in keys_by_feed.values():
        assert len(keys_per_file) > 1
        assert all(
            a <= b
            for a, b in pairwise(key for keys in sorted(keys_per_file) for key in keys)
        )


@pytest.mark.parametrize(
    "name", ["patient_identity_clusters", "patient_duplicate_candidates"]
)
def test_patient_matching_leaves_only_ids_in_checkpoint_dir(
    spark, odd_dir, setting, tmp_path, name
):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        QUERIES[name](spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)
    columns = {
        name
        for path in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(path).names
    }
    assert columns
    assert not columns & {"contact", "date_of_birth", "name", "text"}
