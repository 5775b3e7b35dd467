"""Incrementally apply a batch of appointments to the published facts, mart and check results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import APPOINTMENTS
from somnolake.functions.dates import utc_now
from somnolake.ingestion.raw_tables import prepare_raw_rows
from somnolake.operators.frames import union_all
from somnolake.operators.weights import (
    WEIGHT_COLUMN,
    expand_weights_balanced,
    sum_weights,
)
from somnolake.plans.build import build, read_published_star
from somnolake.plans.incremental import IncrementalChange
from somnolake.plans.mart import sort_mart
from somnolake.plans.schemas import MART
from somnolake.plans.star import Star
from somnolake.quality import suite
from somnolake.quality.catalog import CHECKS
from somnolake.quality.checks import AcceptedValues
from somnolake.storage.folders import shared_folder
from somnolake.warehouse import BUILT_AT, Warehouse

STAGED = "stg_appointments"
FACTS = "fct_appointments"

_APPOINTMENT_CHECKS = [check for check in CHECKS if check.model in (STAGED, FACTS)]
# These failure counts are additive across appointment ids, so only affected ids are rechecked.
ADDITIVE_CHECKS = [
    check for check in _APPOINTMENT_CHECKS if not isinstance(check, AcceptedValues)
]
# These scan only the small mart or one column, so they rerun in full. Other checks are unaffected.
RECOMPUTED_CHECKS = [
    *(check for check in _APPOINTMENT_CHECKS if isinstance(check, AcceptedValues)),
    *(check for check in CHECKS if check.model == MART),
]


def ingest_appointments(
    warehouse: Warehouse, batch_df: DataFrame, label: str, today: date
) -> None:
    """Append typed appointments idempotently per `label`, then refresh the models and checks.

    The result matches a full build and check, but only changed facts are rewritten (see
    `plans.incremental`). This relies on the last recorded check results, so it falls back to a
    full refresh if there are none for `today`, or if any table was written since, whether by
    another job or by an interrupted run of this one.
    """
    previous_results = suite.read_current_results(warehouse, today)
    existing_df = warehouse.read(APPOINTMENTS.name)
    appended_df = warehouse.append(
        APPOINTMENTS.name, prepare_raw_rows(batch_df, APPOINTMENTS), label
    )
    if suite.read_current_results(warehouse, today) is not None:
        return
    if previous_results is None or warehouse.latest_only:
        suite.check_and_record(warehouse, build(warehouse, today), just_built=True)
    else:
        _apply_incremental_update(
            warehouse, existing_df, appended_df, previous_results, today
        )


def _apply_incremental_update(
    warehouse: Warehouse,
    existing_df: DataFrame,
    batch_df: DataFrame,
    previous_results: DataFrame,
    today: date,
) -> None:
    def read_existing(feed: str) -> DataFrame:
        return existing_df if feed == APPOINTMENTS.name else warehouse.read(feed)

    with shared_folder(warehouse.spark).work_folder() as work_dir:
        change = IncrementalChange(
            read_existing, {APPOINTMENTS.name: batch_df}, work_dir
        )
        delta = change.net_facts(FACTS)
        affected_ids = work_dir.keep(delta.select(APPOINTMENTS.key).distinct())
        old_staged = work_dir.keep(
            change.old[STAGED].join(affected_ids, APPOINTMENTS.key, "semi")
        )
        old_facts = work_dir.keep(
            warehouse.table(FACTS).rows_for(affected_ids).drop(BUILT_AT)
        )
        updated_facts = work_dir.keep(
            sum_weights(
                union_all([old_facts.withColumn(WEIGHT_COLUMN, F.lit(1)), delta])
            )
        )

        warehouse.restate(
            FACTS,
            expand_weights_balanced(updated_facts).withColumn(BUILT_AT, utc_now()),
        )
        mart = sort_mart(work_dir.keep(change.applied_to(warehouse.read(MART))))
        warehouse.replace(MART, mart.withColumn(BUILT_AT, utc_now()))

        before = _build_star_subset(warehouse, today, old_staged, old_facts)
        updated_staged = old_staged.unionByName(change.new[APPOINTMENTS.name])
        after = _build_star_subset(warehouse, today, updated_staged, updated_facts)
        retractions = suite.run_checks(before, ADDITIVE_CHECKS).withColumn(
            "failures", -F.col("failures")
        )
        partial_results = [
            suite.exclude_checks(previous_results, RECOMPUTED_CHECKS),
            suite.run_checks(read_published_star(warehouse, today), RECOMPUTED_CHECKS),
            suite.run_checks(after, ADDITIVE_CHECKS),
            retractions,
        ]
        suite.record(
            warehouse, suite.merge_check_results(union_all(partial_results)), today
        )


def _build_star_subset(
    warehouse: Warehouse, today: date, staged: DataFrame, facts: DataFrame
) -> Star:
    """Return the published models, restricted to the given appointments and their patients."""
    star = read_published_star(warehouse, today)
    star[STAGED], star[FACTS] = staged, facts
    star["dim_patients"] = star["dim_patients"].join(facts, "patient_sk", "semi")
    return star
