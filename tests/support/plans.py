"""Helpers for inspecting physical plans and measuring partition skew."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNSCALABLE_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a Python function per row": r"BatchEvalPython",
    "a window over all rows": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "a group gathered into one value": r"collect_list|collect_set",
}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output without using stdout, so it is safe to call from any thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_scalable(df_or_plan: DataFrame | str, but_for: str | None = None) -> None:
    """Assert that the plan matches none of the `UNSCALABLE_PATTERNS`, except `but_for`."""
    plan = df_or_plan if isinstance(df_or_plan, str) else get_physical_plan(df_or_plan)
    violations = {
        name
        for name, pattern in UNSCALABLE_PATTERNS.items()
        if re.search(pattern, plan)
    } - {but_for}
    assert not violations, f"the plan has {violations}:\n{plan}"


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, evaluating every column."""
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the shuffled rows that include `column`. Requires `plain_shuffles`."""

    def count_in_subtree(node) -> int:
        children, count = node.children(), 0
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            count = node.metrics().apply("shuffleRecordsWritten").value()
        return count + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return count_in_subtree(plan)
