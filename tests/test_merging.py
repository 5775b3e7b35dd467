"""Test that merges into a current-state table are order-independent, atomic and idempotent."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from somnolake.feeds import APPOINTMENTS, BILLING, PATIENTS
from somnolake.history.current import CurrentTable, get_latest_records
from somnolake.sources.extracts import read_extract
from somnolake.storage.folders import Folder
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "feed", [PATIENTS, APPOINTMENTS, BILLING], ids=lambda feed: feed.name
)
def test_merge_is_order_independent_and_idempotent(spark, odd_dir, folder, feed):
    extract_df = read_extract(spark, odd_dir, feed.name)
    table = CurrentTable.of_feed(folder, feed)
    is_recent = F.month("received_at") > 6
    table.merge(extract_df.filter(is_recent))
    table.merge(extract_df.filter(~is_recent))
    batches_before = table.table.batches()

    table.merge(extract_df)

    assert table.table.batches() == batches_before
    assert_same_rows(table.read(), get_latest_records(extract_df, feed))


def test_interrupted_merge_preserves_existing_rows(spark, odd_dir, folder):
    extract_df = read_extract(spark, odd_dir, "patients")
    table = CurrentTable.of_feed(folder, PATIENTS)
    table.merge(extract_df.filter(F.month("received_at") == 3))
    rows_before = table.read().collect()

    with patch.object(Folder, "rename_to", side_effect=OSError), pytest.raises(OSError):
        table.merge(extract_df)
    assert_same_rows(table.read(), rows_before)

    table.merge(extract_df)
    assert_same_rows(table.read(), get_latest_records(extract_df, PATIENTS))
