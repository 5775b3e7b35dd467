"""Run any number of checks in a single pass.

Each model is scanned once. Every row emits its `evidence` value for each check, parent models emit
their keys, and one aggregation by check and value evaluates all check types together. This needs
no join, and partial aggregation reduces even a heavily skewed value to one row per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.dates import utc_now
from somnolake.functions.measures import sum_or_zero
from somnolake.operators.frames import join_null_safe, literal_frame, union_all
from somnolake.operators.weights import weight
from somnolake.plans.star import Star
from somnolake.quality.catalog import CHECKS
from somnolake.quality.checks import Check, Relationship
from somnolake.storage.tables import Table
from somnolake.warehouse import Warehouse

CHECK_KEY = ["model", "column_name", "check_name"]
CHECK_SCHEMA = "model string, column_name string, check_name string"
RESULT_SCHEMA = f"{CHECK_SCHEMA}, failures bigint, passed boolean"
CHECK_LOG_SCHEMA = f"checked_at timestamp_ntz, {RESULT_SCHEMA}, verdict boolean"


class CheckReport(NamedTuple):
    """The persisted results of one suite run, and whether every check passed."""

    results: DataFrame
    passed: bool


def run_checks(star: Star, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with its failure count. All checks run even if some fail."""
    violations = _find_violations(star, checks)
    totals = violations.groupBy("check").agg(sum_or_zero("failures").alias("failures"))
    failures = F.zeroifnull("failures")
    return (
        _build_check_metadata(violations, checks)
        .join(totals, "check", "left")
        .withColumns({"failures": failures, "passed": failures == 0})
        .drop("check")
    )


def find_failing_values(star: Star, checks: Sequence[Check]) -> DataFrame:
    """Return the duplicate, invalid or orphaned values that fail checks, with their row counts."""
    violations = _find_violations(star, checks)
    with_metadata = violations.join(_build_check_metadata(violations, checks), "check")
    return with_metadata.select("model", "column_name", "value", "row_count")


def exclude_checks(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Filter out the results of the given checks."""
    return join_null_safe(
        results,
        _build_check_metadata(results, checks).select(CHECK_KEY),
        CHECK_KEY,
        "anti",
    )


def merge_check_results(results: DataFrame) -> DataFrame:
    """Merge partial results from disjoint subsets of the models into one result per check."""
    failures = F.sum("failures")
    totals = failures.alias("failures"), (failures == 0).alias("passed")
    return results.groupBy(CHECK_KEY).agg(*totals)


def get_check_log(warehouse: Warehouse) -> Table:
    """Return the table of results from all suite runs, each identified by `checked_at`."""
    return warehouse.journal("checks", CHECK_LOG_SCHEMA)


def check_and_record(
    warehouse: Warehouse, star: Star, just_built: bool = False
) -> CheckReport:
    """Run the full suite and `record` the results.

    Set `just_built` when all models are up to date with the raw tables.
    """
    return record(warehouse, run_checks(star), star.today if just_built else None)


def record(
    warehouse: Warehouse, results: DataFrame, as_of_date: date | None
) -> CheckReport:
    """Append the suite's results to the check log, with the overall pass/fail status on each row.

    Pass `as_of_date` if all models are up to date as of that date. `read_current_results` then
    returns these results until a table changes.
    """
    with warehouse.root.work_folder() as work_dir:
        results = work_dir.keep(results.hint("rebalance"))
        passed = results.filter(~F.col("passed")).isEmpty()
        log_entries = results.withColumns(
            {"checked_at": utc_now(), "verdict": F.lit(passed)}
        )
        label = as_of_date and _state_label(warehouse, as_of_date)
        return CheckReport(get_check_log(warehouse).append(log_entries, label), passed)


def read_current_results(warehouse: Warehouse, today: date) -> DataFrame | None:
    """Return logged results for the current warehouse state, or None if not known to be up to date."""
    check_log = get_check_log(warehouse)
    paths = check_log.batches(_state_label(warehouse, today))
    return check_log.scan(paths) if paths else None


def last_check_passed(warehouse: Warehouse) -> bool:
    """Return whether the latest logged run passed, or False if there is none."""
    check_log = get_check_log(warehouse)
    return not check_log.scan(check_log.batches()[-1:]).filter("verdict").isEmpty()


def _state_label(warehouse: Warehouse, today: date) -> str:
    return f"{today:%Y%m%d}_{warehouse.state()}"


def _find_violations(star: Star, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and failing value, identifying checks by their index in `checks`."""
    exprs_by_model: dict[str, list[tuple[Column, Column, Column]]] = defaultdict(list)
    indices_by_type = defaultdict(list)
    weights = {
        model: weight(star[model]) for model in dict.fromkeys(c.model for c in checks)
    }
    for index, check in enumerate(checks):
        check_id = F.lit(index)
        value = check.evidence(star.today)
        indices_by_type[type(check)].append(index)
        exprs_by_model[check.model].append((check_id, value, weights[check.model]))
        if isinstance(check, Relationship):
            # Give parent keys a weight of zero to distinguish them from child rows.
            exprs_by_model[check.parent].append(
                (check_id, value, F.lit(0).cast("bigint"))
            )

    check_values = union_all(
        _unpivot_check_values(star[model], exprs)
        for model, exprs in exprs_by_model.items()
    )
    row_count = F.sum("weight")
    has_parent = F.min("weight") == 0
    failures = F.coalesce(
        *(
            F.when(
                F.col("check").isin(indices), check_type.failures(row_count, has_parent)
            )
            for check_type, indices in indices_by_type.items()
        )
    )
    return (
        check_values.filter(F.isnotnull("value"))
        .groupBy("check", "value")
        .agg(row_count.alias("row_count"), failures.alias("failures"))
        .filter(F.col("failures") > 0)
    )


def _unpivot_check_values(
    df: DataFrame, check_exprs: Sequence[tuple[Column, Column, Column]]
) -> DataFrame:
    stack_args = [expr for exprs in check_exprs for expr in exprs]
    return df.select(
        F.stack(F.lit(len(check_exprs)), *stack_args).alias("check", "value", "weight")
    )


def _build_check_metadata(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (index, check.model, check.column, check.name)
        for index, check in enumerate(checks)
    ]
    return literal_frame(results.sparkSession, rows, f"check int, {CHECK_SCHEMA}")
