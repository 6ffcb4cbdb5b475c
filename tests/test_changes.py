"""Tests for merging change logs and refreshing stored marts."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from paytally.operators.rows import create_report_df
from paytally.plans.build import fct_order_reconciliation
from paytally.plans.merging import ORDER_LOG, PAYMENT_LOG, split_by_arrival
from paytally.plans.refresh import backfill_mart_months, incremental_mart_refresh
from paytally.sources.landed import read_source
from paytally.sources.schemas import get_schema_ddl
from paytally.sources.tables import Table
from tests.support.tables import (
    add_rows,
    assert_rows,
    order,
    make_payment,
    read_rows,
    run_reference_sql,
    write_tables,
)


def make_delete_event(order_id):
    timestamp = datetime(2024, 1, 1)
    metadata = {
        "update_id": len(order_id),
        "changed_at": timestamp,
        "received_at": timestamp,
        "change_kind": "delete",
    }
    return metadata | make_payment(order_id, None)


@pytest.mark.parametrize("log", [ORDER_LOG, PAYMENT_LOG], ids=lambda log: log.feed)
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_root, tmp_path, log
):
    updates = [tuple(row.values()) for row in read_rows(odd_root, log.feed)]
    random.Random(0).shuffle(updates)
    table = Table(spark, str(tmp_path)).replace(
        log.unchanged(read_source(spark, odd_root, log.source))
    )
    for batch_index in (0, 1, 1, 2, 0):
        log.merge(
            table,
            create_report_df(spark, updates[batch_index::3], get_schema_ddl(log.feed)),
        )
        if batch_index == 1:
            table.compact()
    assert_rows(
        log.live_rows(table.read()), run_reference_sql(odd_root, f"merge_{log.feed}")
    )


def test_change_log_is_batched_by_arrival_time(spark, shop_root):
    updates_df = read_source(spark, shop_root, "payment_updates")
    first, second, third = (
        [row.received_at for row in batch_df.collect()]
        for batch_df in split_by_arrival(updates_df, 3)
    )
    assert max(first) < min(second) and max(second) < min(third)
    assert len(first + second + third) == updates_df.count()


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_root, tmp_path
):
    fct_order_reconciliation(spark, odd_root, str(tmp_path))
    for _ in range(2):
        assert_rows(
            incremental_mart_refresh(spark, odd_root, str(tmp_path)),
            run_reference_sql(odd_root, "incremental_mart_refresh"),
        )


def test_backfill_clears_emptied_open_month_and_preserves_closed_partitions(
    spark, tmp_path
):
    orders = [
        order("closed", datetime(2023, 9, 30)),
        order("open", datetime(2023, 10, 1)),
        order("undated"),
    ]
    root = write_tables(
        tmp_path / "in",
        orders=orders,
        order_payments=[make_payment(row["order_id"], 5) for row in orders],
    )
    mart = Table(spark, str(tmp_path / "mart"))

    def get_closed_partition_mtimes():
        paths = [
            Path(uri.removeprefix("file:"))
            for uri in mart.read().inputFiles()
            if "2023-09" in uri
        ]
        return {path: path.stat().st_mtime_ns for path in paths}

    assert backfill_mart_months(spark, root, mart.location).count() == 3
    mtimes_before = get_closed_partition_mtimes()
    add_rows(
        root, "payment_updates", [make_delete_event(row["order_id"]) for row in orders]
    )
    summary_df = backfill_mart_months(spark, root, mart.location)
    assert_rows(
        summary_df.select("order_month", "total_paid", "restated"),
        [("2023-09", 5.0, False), (None, 5.0, False)],
    )
    assert mtimes_before and get_closed_partition_mtimes() == mtimes_before


def test_backfill_rejects_invalid_month(spark, tiny_root):
    with pytest.raises(ValueError, match="yyyy-MM"):
        backfill_mart_months(spark, tiny_root, first_month="2023-13")
