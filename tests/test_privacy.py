"""Test role-based access control, data masking and per-clinic export isolation."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from somnolake.functions.dates import REPORTING_DATE
from somnolake.plans.build import build
from somnolake.privacy.export import EXPORTED_MODELS, export_by_clinic
from somnolake.privacy.roles import MASK_TEXT, publish_views, read_as_role
from somnolake.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse
from tests.support.files import write_data_folder
from tests.support.small_chain import make_sample_feeds


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    """Return a warehouse and its star schema. Views published before the build must reflect it."""
    input_dir = write_data_folder(
        tmp_path_factory.mktemp("clean"), **make_sample_feeds()
    )
    warehouse = Warehouse.over_extracts(spark, input_dir)
    publish_views(warehouse, "SYSADMIN", "ANALYST_ROLE", "INTERN")
    return warehouse, build(warehouse, REPORTING_DATE)


def get_role_views(warehouse, role):
    views_df = warehouse.spark.sql(f"SHOW VIEWS IN {warehouse.name}_for_{role}")
    return {row.viewName for row in views_df.filter("NOT isTemporary").collect()}


def test_privileged_role_reads_all_layers_unmasked(shared):
    warehouse, _ = shared
    assert get_role_views(warehouse, "SYSADMIN") == set(LAYER_BY_TABLE)
    assert (
        read_as_role(warehouse, "SYSADMIN", "stg_patients").first().email
        == "one@example.org"
    )
    assert read_as_role(warehouse, "SYSADMIN", "dim_patients").first().date_of_birth


@pytest.mark.parametrize("role", ["ANALYST_ROLE", "INTERN"])
def test_unprivileged_role_reads_only_masked_analytics(shared, role):
    warehouse, _ = shared
    patients_df = read_as_role(warehouse, role, "dim_patients")
    masked_df = patients_df.select("email_hash", "phone_hash", "date_of_birth")
    assert masked_df.collect() == [(MASK_TEXT, MASK_TEXT, None)] * 3
    assert get_role_views(warehouse, role) == set(LAYERS["analytics"])
    for table in (*LAYERS["raw"], *LAYERS["staging"]):
        with pytest.raises(PermissionError):
            read_as_role(warehouse, role, table)


def test_lowercase_role_name_cannot_access_privileged_views(shared):
    warehouse, _ = shared
    with pytest.raises(ValueError, match="upper-case"):
        read_as_role(warehouse, "sysadmin", "dim_patients")


def test_clinic_export_contains_only_its_own_masked_rows(shared, folder):
    _, star = shared
    export_by_clinic(star, folder)
    export_dir = Path(export_by_clinic(star, folder).path)

    for clinic in star["dim_clinics"].collect():
        files = list((export_dir / f"clinic={clinic.clinic_id}").rglob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert {row["clinic_sk"] for row in rows} == {clinic.clinic_sk}
        assert {row.get("email_hash", MASK_TEXT) for row in rows} == {MASK_TEXT}
    c1_tables = [
        pq.read_table(export_dir / "clinic=C1" / f"model={model}")
        for model in EXPORTED_MODELS
    ]
    assert [len(table) for table in c1_tables] == [3, 5, 2, 2]
