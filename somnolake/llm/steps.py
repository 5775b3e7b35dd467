"""Materialize intermediate results to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from somnolake.storage.folders import scratch_folder, shared_folder

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared folder until the context exits.

    Downstream steps read the written data, never the upstream shuffle files. Shuffle cleanup after
    each write is therefore enabled within the context, unless the session already configures it.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with shared_folder(spark).work_folder() as work_folder:
            yield work_folder.keep
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize_result(df: DataFrame) -> DataFrame:
    """Write `df` to the scratch folder so it stays readable after its intermediates are deleted."""
    return scratch_folder(df.sparkSession).keep(df)
