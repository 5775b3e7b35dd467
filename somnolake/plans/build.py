"""Publish the models: staging as views, and the analytics layer as fully rebuilt tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.feeds import FEEDS
from somnolake.functions.dates import utc_now
from somnolake.operators.frames import union_all
from somnolake.plans.mart import sort_mart
from somnolake.plans.schemas import MART, NATURAL_IDS
from somnolake.plans.star import Star, latest_version_reader
from somnolake.session import run_concurrently
from somnolake.storage.folders import Folder, shared_folder
from somnolake.warehouse import BUILT_AT, LAYER_BY_TABLE, LAYERS, Warehouse

ALL_MODELS = tuple(NATURAL_IDS)

# Tables in a step depend only on earlier steps, so they are built concurrently.
BUILD_STEPS = (
    ("dim_clinics",),
    ("dim_clinicians", "dim_patients"),
    ("fct_appointments", "fct_sleep_studies"),
    (MART,),
)


def publish(warehouse: Warehouse, star: Star, name: str) -> DataFrame:
    """Rebuild an analytics table with a build timestamp and return the stored rows.

    Downstream models in `star` then read from the stored table.
    """
    df = star.assemble(name)
    df = sort_mart(df) if name == MART else star.unweighted(df)
    star[name] = warehouse.replace(name, df.withColumn(BUILT_AT, utc_now())).drop(
        BUILT_AT
    )
    return star[name]


def read_published_star(
    warehouse: Warehouse, today: date, work_dir: Folder | None = None
) -> Star:
    """Read the currently published models. A table that was never built is empty."""

    def read_with_received_at(feed: str) -> DataFrame:
        received_at = F.coalesce("_delivered_at", "_ingested_at").alias("received_at")
        return warehouse.read(feed).select(*FEEDS[feed].columns, received_at)

    read_raw = (
        latest_version_reader(read_with_received_at, work_dir)
        if warehouse.latest_only
        else warehouse.read
    )
    star = Star(read_raw, today)
    for name in LAYERS["analytics"]:
        star[name] = warehouse.read(name).drop(BUILT_AT)
    return star


def build(
    warehouse: Warehouse, today: date, models: Collection[str] = ALL_MODELS
) -> Star:
    """Publish the given models (all eleven by default) from their published upstream models.

    Each table is replaced in full, so an interrupted build is safe to rerun.
    """
    for name in LAYERS["staging"]:
        if name in models:
            warehouse.register(name)

    with shared_folder(warehouse.spark).work_folder() as work_dir:
        rebuild = partial(
            publish, warehouse, read_published_star(warehouse, today, work_dir)
        )
        for step in BUILD_STEPS:
            run_concurrently(
                warehouse.spark, rebuild, [name for name in step if name in models]
            )
    return read_published_star(warehouse, today)


def count_model_rows_and_ids(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct natural keys of each model, reading it through the catalog."""
    return union_all(
        warehouse.spark.table(warehouse.qualified(name)).select(
            F.lit(name).alias("model"),
            F.lit(LAYER_BY_TABLE[name]).alias("layer"),
            F.lit("view" if name in LAYERS["staging"] else "table").alias("kind"),
            F.count("*").alias("row_count"),
            F.count_distinct(natural_id).alias("distinct_ids"),
        )
        for name, natural_id in NATURAL_IDS.items()
    )
