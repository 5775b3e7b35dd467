"""Validate and write already typed batches, such as migrations or backfills, to raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import Feed
from somnolake.ingestion import audit
from somnolake.ingestion.raw_tables import prepare_raw_rows
from somnolake.operators.frames import literal_frame
from somnolake.session import run_concurrently
from somnolake.sources.records import table_rules
from somnolake.warehouse import Warehouse


def find_rule_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row for each value that is required but missing or exceeds its length limit."""
    violations = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.name).alias("rule"),
                F.length(rule.column).alias("value_length"),
            ),
        )
        for rule in table_rules(feed)
    ]
    return df.filter(F.coalesce(*violations).isNotNull()).select(
        F.lit(feed.name).alias("table_name"),
        F.col(feed.key).alias("record_id"),
        F.inline(F.array_compact(F.array(violations))),
    )


def validate_and_write_batches(
    warehouse: Warehouse, batches: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Write each batch only if all its rows pass validation, and return one audit row per batch.

    Incremental batches are appended without watermark filtering; full-refresh batches overwrite
    the table. An empty batch keeps the existing rows.
    """

    def validate_and_write(feed: Feed) -> tuple:
        df, rules = batches[feed], list(table_rules(feed))
        row_count, *violation_counts = df.agg(
            F.count("*"), *(F.count_if(rule.broken) for rule in rules)
        ).first()
        errors = [
            f"{rule.message} in {n} rows"
            for rule, n in zip(rules, violation_counts, strict=True)
            if n
        ]
        if errors:
            return feed.name, None, None, feed.name, 0, audit.INVALID, "; ".join(errors)
        if row_count:
            write = warehouse.append if feed.cursor else warehouse.replace
            write(feed.name, prepare_raw_rows(df, feed))
        return feed.name, None, None, feed.name, row_count, audit.LOADED, None

    spark = warehouse.spark
    outcomes = literal_frame(
        spark,
        run_concurrently(spark, validate_and_write, batches),
        audit.OUTCOME_SCHEMA,
    )
    return audit.record_outcomes(warehouse, outcomes)
