"""Valid models pass all data quality checks, and each check type detects an injected violation."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from somnolake.plans.build import build, read_published_star
from somnolake.plans.schemas import MART
from somnolake.quality import violations
from somnolake.quality.catalog import CHECKS, get_checks_by_type
from somnolake.quality.checks import Relationship
from somnolake.quality.suite import check_and_record, get_check_log
from somnolake.warehouse import Warehouse
from tests.support.files import write_data_folder
from tests.support.small_chain import make_sample_feeds

LAST_VISIT = date(2024, 3, 2)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    extracts_dir = write_data_folder(
        tmp_path_factory.mktemp("clean"), **make_sample_feeds()
    )
    warehouse = Warehouse.over_extracts(spark, extracts_dir)
    build(warehouse, LAST_VISIT)
    return warehouse


def test_catalog_has_73_distinct_checks():
    assert Counter(check.name for check in set(CHECKS)) == {
        "not_null": 42,
        "unique": 15,
        "accepted_values": 8,
        "relationships": 6,
        "no_future_appointments": 1,
        "rates_valid": 1,
    }


def test_valid_models_pass_and_results_are_logged(built):
    report = check_and_record(built, read_published_star(built, LAST_VISIT))
    assert report.passed
    assert get_check_log(built).read().filter("passed AND verdict").count() == len(
        CHECKS
    )


def test_each_check_type_detects_only_its_injected_violation(built):
    star = read_published_star(built, date(2024, 3, 1))
    star["dim_clinics"] = star["dim_clinics"].replace("South", None, "clinic_name")
    star["dim_patients"] = star["dim_patients"].filter("patient_id != 'P2'")
    star["stg_clinician_notes"] = star["stg_clinician_notes"].union(
        star["stg_clinician_notes"]
    )
    star["stg_billing"] = star["stg_billing"].replace("paid", "Paid", "billing_status")
    star[MART] = star[MART].withColumn(
        "study_completion_rate", F.col("study_completion_rate") * 2
    )

    report = check_and_record(built, star)

    failed_df = report.results.filter("NOT passed").select(
        "model", "check_name", "failures"
    )
    assert not report.passed
    assert sorted(failed_df.collect()) == [
        ("dim_clinics", "not_null", 1),
        ("fct_appointments", "no_future_appointments", 1),
        ("fct_appointments", "relationships", 2),
        (MART, "rates_valid", 1),
        ("stg_billing", "accepted_values", 1),
        ("stg_clinician_notes", "unique", 1),
    ]
    orphans_df = violations.find_orphan_rows(star, get_checks_by_type(Relationship))
    assert sorted(row.record_id for row in orphans_df.collect()) == ["a4", "a5"]
    assert violations.find_invalid_rates(star[MART]).collect() == [
        ("C2", "2024-04", 2.0, None, None)
    ]
