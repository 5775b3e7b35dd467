"""Row-level details of failed checks, for debugging and remediation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.dates import date_literal
from somnolake.operators.frames import empty_frame, union_all
from somnolake.operators.weights import WEIGHT_COLUMN, expand_weights_balanced, weight
from somnolake.plans.schemas import NATURAL_IDS
from somnolake.plans.star import Star
from somnolake.quality.catalog import any_rate_out_of_range, dated_after
from somnolake.quality.checks import Check, NotNull, Relationship
from somnolake.quality.suite import find_failing_values
from somnolake.storage.folders import scratch_folder

VIOLATION_KEY = ["model", "column_name", "value"]
ORPHAN_SCHEMA = "model string, column_name string, record_id string, value string"


def find_null_rows(star: Star, checks: Iterable[NotNull]) -> DataFrame:
    """Return one row per model row and checked column whose value is null."""
    return expand_weights_balanced(_check_values_by_row(star, checks).drop("value"))


def find_orphan_rows(star: Star, checks: Sequence[Relationship]) -> DataFrame:
    """Return one row per model row and checked column whose value is missing from the parent model.

    The orphaned values are first found by aggregation and materialized, so Spark can broadcast them
    if they are few or split skewed partitions otherwise. Only columns with orphans are rescanned.
    """
    spark = star[checks[0].model].sparkSession
    orphan_keys = scratch_folder(spark).keep(
        find_failing_values(star, checks).select(VIOLATION_KEY)
    )
    failed_columns = (
        orphan_keys.select("model", "column_name").distinct().take(len(checks))
    )
    failed_checks = [
        check for check in checks if (check.model, check.column) in failed_columns
    ]
    if not failed_checks:
        return empty_frame(spark, ORPHAN_SCHEMA)
    candidates = _check_values_by_row(star, failed_checks)
    return expand_weights_balanced(
        candidates.join(orphan_keys, VIOLATION_KEY).select(candidates.columns)
    )


def find_future_appointments(facts: DataFrame, today: date) -> DataFrame:
    """Return appointment facts dated after `today`."""
    return expand_weights_balanced(facts.filter(dated_after(today))).select(
        "appointment_id", "appointment_date", date_literal(today).alias("today")
    )


def find_invalid_rates(mart: DataFrame) -> DataFrame:
    """Return mart rows with a rate outside [0, 1]. Null rates pass."""
    return mart.filter(any_rate_out_of_range()).select(
        "clinic_id",
        "month_year",
        "study_completion_rate",
        "followup_compliance_rate",
        "appointment_completion_rate",
    )


def _check_values_by_row(star: Star, checks: Iterable[Check]) -> DataFrame:
    """Return each check's `evidence` values with record ids and weights, in one scan per model."""
    exprs_by_model = defaultdict(dict)
    for check in checks:
        exprs_by_model[check.model][check.column] = check.evidence(star.today)

    def unpivot_model(model: str, check_exprs: Mapping[str, Column]) -> DataFrame:
        records = star[model].select(
            F.lit(model).alias("model"),
            F.col(NATURAL_IDS[model]).alias("record_id"),
            weight(star[model]).alias(WEIGHT_COLUMN),
            *(value.alias(column) for column, value in check_exprs.items()),
        )
        stack_args = [
            expr for column in check_exprs for expr in (F.lit(column), column)
        ]
        stack_expr = F.stack(F.lit(len(check_exprs)), *stack_args).alias(
            "column_name", "value"
        )
        return records.select("model", "record_id", WEIGHT_COLUMN, stack_expr)

    check_values = union_all(starmap(unpivot_model, exprs_by_model.items())).filter(
        F.isnotnull("value")
    )
    return check_values.select(
        "model", "column_name", "record_id", "value", WEIGHT_COLUMN
    )
