"""Test building and publishing the star schema and mart against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from somnolake.functions.dates import REPORTING_DATE
from somnolake.plans import star as star_module
from somnolake.plans.build import build, count_model_rows_and_ids
from somnolake.plans.incremental import StoredMart
from somnolake.plans.schemas import MART
from somnolake.plans.staging import STAGING_MODELS
from somnolake.plans.star import Star, read_staged
from somnolake.reports import queries as reports
from somnolake.sources.extracts import read_extract
from somnolake.warehouse import BUILT_AT, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.files import write_data_folder
from tests.support.plans import (
    assert_scalable,
    get_max_partition_share,
    get_physical_plan,
)
from tests.support.small_chain import MART_COLUMNS, MART_ROWS, make_sample_feeds


def test_rerun_after_interrupted_build_produces_expected_mart(spark, tmp_path):
    warehouse = Warehouse.over_extracts(
        spark, write_data_folder(tmp_path, **make_sample_feeds())
    )
    with patch.object(star_module, "monthly_mart", side_effect=OSError), pytest.raises(
        OSError
    ):
        build(warehouse, REPORTING_DATE)
    build(warehouse, REPORTING_DATE)

    mart_df = spark.table(warehouse.qualified(MART))
    assert mart_df.select(*MART_COLUMNS).collect() == MART_ROWS
    assert mart_df.filter(F.isnull(BUILT_AT)).isEmpty()
    facts_df = spark.table(warehouse.qualified("fct_appointments")).orderBy(
        "appointment_id"
    )
    days_to_next = [row.days_to_next_appointment for row in facts_df.collect()]
    assert days_to_next == [30, 31, None, 0, None, None]
    assert (
        count_model_rows_and_ids(warehouse)
        .filter("model = 'dim_patients'")
        .first()
        .row_count
        == 3
    )
    assert not {"email", "phone"} & set(warehouse.read("dim_patients").columns)


@pytest.mark.parametrize("stage", STAGING_MODELS.values(), ids=list(STAGING_MODELS))
def test_staging_is_idempotent(spark, odd_dir, stage):
    staged_df = read_staged(spark, odd_dir, stage.feed.name)
    assert_same_rows(stage(staged_df), staged_df)


def test_incremental_refresh_writes_only_changed_months_once(spark, tmp_path, folder):
    tables = make_sample_feeds()
    before_dir = write_data_folder(tmp_path / "before", **tables)
    # This February appointment is also a follow-up to the patient's last January appointment.
    appointment = {**tables["appointments"][4], "appointment_date": date(2024, 2, 14)}
    tables["appointments"].append(appointment)
    after_dir = write_data_folder(tmp_path / "after", **tables)
    increment_dir = write_data_folder(tmp_path / "new", appointments=[appointment])

    mart = StoredMart(folder)
    mart.rebuild(partial(read_extract, spark, before_dir))
    for _ in range(2):
        mart.take_in(
            partial(read_extract, spark, before_dir),
            partial(read_extract, spark, increment_dir),
        )

    _, refresh_batch = mart.table.batches()
    assert {row.month_year for row in mart.table.scan([refresh_batch]).collect()} == {
        "2024-01",
        "2024-02",
    }
    assert_same_rows(mart.read(), Star.over_extracts(spark, after_dir)[MART])


def test_mart_query_plan_is_scalable(spark, data_dir):
    assert_scalable(Star.over_extracts(spark, data_dir)[MART])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        reports.insurer_collections(spark, sample_dir), "formatted"
    )
    assert "GreaterThan(amount,0.0)" in plan
    assert "service_description" not in plan


@pytest.mark.parametrize("flood", ["one patient", "one row", "one chart"])
def test_fact_partitions_stay_balanced_with_skewed_input(
    spark, tmp_path, setting, flood
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables, num_rows = make_sample_feeds(), 120_000
    appointment = tables["appointments"][0]
    patient = tables["patients"][2]
    if flood == "one patient":
        tables["appointments"] += [
            {**appointment, "appointment_id": f"x{n}"} for n in range(num_rows)
        ]
    elif flood == "one row":
        tables["appointments"] += [appointment] * num_rows
    else:
        tables["patients"] += [
            {**patient, "updated_at": datetime(2024, 6, 1)}
        ] * num_rows

    star = Star.over_extracts(spark, write_data_folder(tmp_path, **tables))
    facts_df = star.unweighted(star["fct_appointments"])
    assert facts_df.count() == num_rows + 6
    assert get_max_partition_share(facts_df) < 0.25
