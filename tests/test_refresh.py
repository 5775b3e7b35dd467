"""An incremental refresh matches a full build and processes few rows beyond the incoming batch."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import functions as F

from somnolake.feeds import FEEDS, PATIENTS
from somnolake.functions.dates import REPORTING_DATE
from somnolake.ingestion.typed_batches import validate_and_write_batches
from somnolake.plain_sql import load_sql
from somnolake.plans.incremental import IncrementalChange
from somnolake.plans.refresh import FACTS, ingest_appointments
from somnolake.plans.schemas import MART
from somnolake.quality.suite import read_current_results
from somnolake.sources.extracts import read_extract
from somnolake.warehouse import BUILT_AT, Warehouse
from tests.support.compare import assert_matches_sql
from tests.support.files import extract_of
from tests.support.small_chain import make_sample_feeds

STATIC_FEEDS = [name for name in FEEDS if name != "appointments"]


def slice_by_percent(df, start, stop):
    """Return rows in hash buckets [start, stop) of 100, sampling across patients and dates."""
    return df.filter(F.pmod(F.hash(*df.columns), 100).between(start, stop - 1))


def test_facts_mart_and_checks_match_full_build_after_each_batch(
    spark, data_dir, database
):
    warehouse = Warehouse.over_extracts(spark, data_dir, STATIC_FEEDS)
    appointments_df = read_extract(spark, data_dir, "appointments")
    for start, stop in ((0, 60), (60, 95), (95, 100)):
        for _ in range(2):
            batch_df = slice_by_percent(appointments_df, start, stop)
            ingest_appointments(warehouse, batch_df, f"test.{start}", REPORTING_DATE)

        database.register(
            "so_far", slice_by_percent(appointments_df, 0, stop).toArrow()
        )
        database.execute("CREATE OR REPLACE TABLE appointments AS FROM so_far")
        for model in (FACTS, MART):
            published_df = spark.table(warehouse.qualified(model)).drop(BUILT_AT)
            assert_matches_sql(published_df, database, load_sql(model))
        results_df = read_current_results(warehouse, REPORTING_DATE).drop(
            "checked_at", "verdict"
        )
        assert_matches_sql(results_df, database, load_sql("check_suite"))
    assert len(warehouse.table(FACTS).batches()) == 3


def test_small_batch_recomputes_and_rewrites_few_fact_rows(spark, sample_dir, folder):
    warehouse = Warehouse.over_extracts(spark, sample_dir, STATIC_FEEDS)
    appointments_df = read_extract(spark, sample_dir, "appointments")
    batch_df = slice_by_percent(appointments_df, 99, 100)
    assert not batch_df.filter("patient_id = 'WALKIN-0001'").isEmpty()
    ingest_appointments(
        warehouse, slice_by_percent(appointments_df, 0, 99), "test.0", REPORTING_DATE
    )

    change = IncrementalChange(warehouse.read, {"appointments": batch_df}, folder)
    assert change.reached["appointments"].count() <= 3 * batch_df.count()

    ingest_appointments(warehouse, batch_df, "test.1", REPORTING_DATE)
    facts = warehouse.table(FACTS)
    initial_count, rewritten_count = (
        facts.scan([path]).count() for path in facts.batches()
    )
    assert rewritten_count < 0.03 * initial_count


def test_external_write_or_new_reporting_date_triggers_full_build(spark, warehouse):
    tables = make_sample_feeds()
    make_df = partial(extract_of, spark)
    appointments = tables.pop("appointments")
    validate_and_write_batches(
        warehouse, {FEEDS[name]: make_df(name, *rows) for name, rows in tables.items()}
    )

    def ingest_and_describe_facts(index, reporting_date):
        batch_df = make_df("appointments", appointments[index])
        ingest_appointments(warehouse, batch_df, f"test.{index}", reporting_date)
        table_name = warehouse.qualified(FACTS)
        return (
            spark.table(table_name).count(),
            spark.catalog.getTable(table_name).tableType,
        )

    assert ingest_and_describe_facts(0, REPORTING_DATE) == (1, "EXTERNAL")
    assert ingest_and_describe_facts(1, REPORTING_DATE) == (2, "VIEW")
    validate_and_write_batches(
        warehouse, {PATIENTS: make_df("patients", tables["patients"][0])}
    )
    assert ingest_and_describe_facts(2, REPORTING_DATE) == (6, "EXTERNAL")
    assert ingest_and_describe_facts(3, date(2025, 1, 2)) == (7, "EXTERNAL")
