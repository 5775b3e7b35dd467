"""Replay stored rows through a streaming job to backfill its table or test a change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.dates import timestamp_ntz_literal
from somnolake.operators.frames import union_all
from somnolake.storage.folders import shared_folder
from somnolake.streaming.runner import read_arrivals

REPLAY_PERIODS = 3


def replay(
    tables: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery],
    arrival_col: str = "received_at",
    num_periods: int = REPLAY_PERIODS,
    read: Callable[..., DataFrame] = read_arrivals,
    period_length: timedelta | None = None,
) -> bool:
    """Replay tables through a job in order of `arrival_col`, which must not contain nulls.

    `start_job` takes one stream per table and runs until all available data is processed. The time
    range is split into equal periods. After each period's files are moved to the input directories,
    the job restarts from its checkpoint, as a scheduled run would. If `period_length` is set, the
    first period holds the entire backlog preceding the others. Returns False if there are no rows.
    """
    spark = tables[0].sparkSession
    arrival_times = union_all(df.select(arrival_col) for df in tables)
    min_ts, max_ts = arrival_times.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None:
        return False

    interval = period_length or (max_ts - min_ts) / num_periods
    period_starts = [min_ts, *(max_ts - interval * i for i in range(1, num_periods))]
    period_expr = sum(
        (F.col(arrival_col) >= timestamp_ntz_literal(ts)).cast("int")
        for ts in period_starts
    )
    with shared_folder(spark).work_folder() as work_dir:
        table_dirs = [
            (work_dir / f"waiting{i}", work_dir / f"inbox{i}")
            for i in range(len(tables))
        ]
        streams = []
        for df, (staging_dir, input_dir) in zip(tables, table_dirs, strict=True):
            df.withColumn("period", period_expr).write.partitionBy("period").parquet(
                staging_dir.path
            )
            streams.append(read(spark, input_dir.create().path, df.schema.toDDL()))

        for period in range(1, num_periods + 1):
            for staging_dir, input_dir in table_dirs:
                if f"period={period}" in staging_dir.names():
                    (staging_dir / f"period={period}").rename_to(
                        input_dir / str(period)
                    )
            start_job(*streams).awaitTermination()
    return True
