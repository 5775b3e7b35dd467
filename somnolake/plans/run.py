"""End-to-end pipeline: load landing files, build models, run checks and report overall status."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from somnolake.feeds import FEEDS
from somnolake.functions.dates import utc_now
from somnolake.ingestion.audit import FAILED, SUCCESS, get_failing_sources, summarize
from somnolake.ingestion.loader import load_all_feeds
from somnolake.operators.frames import literal_frame
from somnolake.plans.build import build
from somnolake.quality.suite import check_and_record
from somnolake.storage.tables import Table
from somnolake.warehouse import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"
STEP_SCHEMA = "step_number int, step string, status string, rows_ingested bigint"


class Step(NamedTuple):
    """The outcome of one pipeline step."""

    name: str
    status: str
    rows_ingested: int | None = None


@dataclass(frozen=True)
class RunSummary:
    """Step results in order: per-source loads, all loads, build, checks and overall status."""

    steps: tuple[Step, ...]

    @property
    def succeeded(self) -> bool:
        """Whether every load, the build and every check succeeded."""
        return self.steps[-1].status == SUCCESS


def get_run_log(warehouse: Warehouse) -> Table:
    """Return the table that records the step results of every run."""
    return warehouse.journal("runs", f"finished_at timestamp_ntz, {STEP_SCHEMA}")


def run_pipeline(warehouse: Warehouse, landing: DataFrame, today: date) -> RunSummary:
    """Load new files, build and check the models, and append the summary to the run log.

    Failed loads do not stop the build, and failed checks do not block publishing the mart: stale
    data for one feed is better than no data. Either marks the run as failed, as does a source
    whose latest delivery failed in an earlier run and has not been fixed.
    """
    audit_entries = load_all_feeds(warehouse.create(), landing)
    load_steps = summarize_load_steps(
        audit_entries, get_failing_sources(warehouse, FEEDS.values())
    )
    steps = [*load_steps, *_build_and_check(warehouse, today)]
    steps.append(Step("verdict", _overall_status(steps)))

    numbered_steps = [(number, *step) for number, step in enumerate(steps, start=1)]
    steps_df = literal_frame(warehouse.spark, numbered_steps, STEP_SCHEMA)
    get_run_log(warehouse).append(
        steps_df.withColumn("finished_at", utc_now()).hint("rebalance")
    )
    return RunSummary(tuple(steps))


def last_run_succeeded(warehouse: Warehouse) -> bool:
    """Return whether the latest logged run succeeded, or False if there are no runs."""
    run_log = get_run_log(warehouse)
    steps_df = run_log.scan(run_log.batches()[-1:])
    return not steps_df.filter(f"step = 'verdict' AND status = '{SUCCESS}'").isEmpty()


def summarize_load_steps(
    audit_entries: DataFrame, failing_sources: Collection[str] = ()
) -> list[Step]:
    """Return one result per source in `audit_entries` or `failing_sources`, plus a total."""
    by_source = {name: Step(name, FAILED, 0) for name in failing_sources}
    for row in summarize(audit_entries, ["source_name"]).take(len(FEEDS)):
        status = FAILED if row.source_name in failing_sources else row.status
        by_source[row.source_name] = Step(row.source_name, status, row.rows_ingested)
    steps = sorted(by_source.values())
    return [
        *steps,
        Step(
            "all_loads",
            _overall_status(steps),
            sum(step.rows_ingested for step in steps),
        ),
    ]


def _build_and_check(warehouse: Warehouse, today: date) -> list[Step]:
    try:
        star = build(warehouse, today)
    except Exception:
        log.exception("the build failed, so the checks are skipped")
        return [Step("build", FAILED), Step("checks", SKIPPED)]
    report = check_and_record(warehouse, star, just_built=True)
    return [
        Step("build", SUCCESS),
        Step("checks", SUCCESS if report.passed else FAILED),
    ]


def _overall_status(steps: list[Step]) -> str:
    return SUCCESS if all(step.status == SUCCESS for step in steps) else FAILED
