"""Match charges to completed appointments, regardless of arrival order.

Either side can be arbitrarily late, so every row must be retained. Spark's stream-stream join
would hold both feeds entirely in executor state and could not split a hot key. Instead, state is
stored in a Parquet table clustered by date, and each micro-batch joins only the dates it can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.functions.clinical import is_completed
from somnolake.functions.dates import days_between
from somnolake.operators.frames import union_all
from somnolake.operators.layout import (
    range_partition_and_sort,
    collect_distinct_months,
    month_range_filter,
)
from somnolake.operators.skew import SALT_COLUMN, HotKeys
from somnolake.operators.weights import WEIGHT_COLUMN, expand_weights_balanced
from somnolake.plans.staging import stage_appointments, stage_billing
from somnolake.session import get_shuffle_partitions
from somnolake.storage.folders import Folder
from somnolake.storage.tables import LogTable
from somnolake.streaming.runner import start_stream

MAX_DAYS_TO_BILL = 30

# Join output can grow quadratically with a key's rows, so this threshold is lower than usual.
HOT_KEY_MIN_ROWS = 500

# A state row is a bill if it has a billing ID, and a visit otherwise.
STATE_SCHEMA = (
    "appointment_id string, day date, clinic_id string, billing_id string, amount double, "
    "count bigint"
)
SCHEMA = (
    "appointment_id string, billing_id string, clinic_id string, appointment_date date, "
    "amount double, days_to_bill int"
)


class BillingMatch:
    """Appends to `table` each matching visit and bill, where the bill is 0 to 30 days later."""

    def __init__(self, root: Folder):
        self.root = root
        self.table = LogTable(root / "matches", SCHEMA)
        self.seen = LogTable(root / "seen", STATE_SCHEMA, _partition_by_day)

    def start(
        self,
        appointments: DataFrame,
        billing: DataFrame,
        every_minutes: float | None = None,
    ) -> StreamingQuery:
        """Process the two raw streams at a trigger interval, or until they are drained."""
        visits = (
            stage_appointments(appointments)
            .filter(is_completed())
            .select(
                "appointment_id", F.col("appointment_date").alias("day"), "clinic_id"
            )
        )
        bills = stage_billing(billing).select(
            "appointment_id",
            F.col("created_at").cast("date").alias("day"),
            "billing_id",
            "amount",
        )
        events = union_all([visits, bills]).dropna(subset=["appointment_id", "day"])
        return start_stream(events, self.match, self.root / "checkpoint", every_minutes)

    def match(self, batch_df: DataFrame, label: str) -> None:
        """Add a micro-batch to the state table and append matches with at least one new side."""
        event_counts = batch_df.groupBy(batch_df.columns).count()
        new_events = self.seen.append(_partition_by_day(event_counts), label)
        prior_paths = sorted(set(self.seen.batches()) - set(self.seen.batches(label)))
        months = collect_distinct_months(new_events, "day")
        date_filter = month_range_filter(
            "day", months, MAX_DAYS_TO_BILL, MAX_DAYS_TO_BILL
        )
        prior_events = self.seen.scan(prior_paths).filter(date_filter)
        events = prior_events.unionByName(new_events)
        hot_keys = HotKeys.find(events, "appointment_id", HOT_KEY_MIN_ROWS)
        matches = _match_visits_to_bills(new_events, events, hot_keys).unionByName(
            _match_visits_to_bills(prior_events, new_events, hot_keys)
        )
        self.table.append(expand_weights_balanced(matches), label)


def _partition_by_day(rows: DataFrame) -> DataFrame:
    return range_partition_and_sort(rows, ["day", "appointment_id", "billing_id"])


def _match_visits_to_bills(
    visit_source: DataFrame, bill_source: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return weighted matches of visits and bills, joined on appointment ID and 30-day period.

    A visit's bills fall in the same period or the next, so binning avoids pairing a hot key's rows
    that are far apart in time. A hot key's bills are also salted across all tasks, and its visits
    are replicated to each of them.
    """
    period = F.floor(F.unix_date("day") / MAX_DAYS_TO_BILL)
    visits = visit_source.filter(F.isnull("billing_id")).select(
        "appointment_id",
        "clinic_id",
        F.col("day").alias("appointment_date"),
        F.col("count").alias("visits"),
        F.explode(F.array(period, period + 1)).alias("period"),
    )
    bills = bill_source.filter(F.isnotnull("billing_id")).drop("clinic_id")
    bills = hot_keys.scatter(bills.withColumn("period", period))
    join_keys = ["appointment_id", "period", SALT_COLUMN]
    if hot_keys:
        bills = bills.repartition(
            get_shuffle_partitions(bills.sparkSession), *join_keys
        )
    return (
        bills.join(hot_keys.replicate(visits), join_keys)
        .withColumn(
            "days_to_bill", days_between(F.col("appointment_date"), F.col("day"))
        )
        .filter(F.col("days_to_bill").between(0, MAX_DAYS_TO_BILL))
        .withColumn(WEIGHT_COLUMN, F.col("visits") * F.col("count"))
    )
