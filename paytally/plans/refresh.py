"""Refresh a stored mart from the change logs, and report their impact."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.reconciliation import (
    ABSENT,
    compute_order_balances,
    read_or_build_mart,
    order_balances,
    reconcile_sources,
)
from paytally.models.staging import stage_source, stg_order_items
from paytally.operators.joins import join_dimension, semi_join
from paytally.plans.merging import ORDER_LOG, PAYMENT_LOG, read_source_with_changes
from paytally.sources.landed import read_source
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table

# Reads a source or a change log by name.
Reader = Callable[[str], DataFrame]


def refresh_orders(mart: Table, read: Reader) -> None:
    """Rerun reconciliation for the orders in either change log, and upsert or delete their rows in the mart.

    The sources are filtered to those orders before the change logs are applied.
    """
    order_updates = read(ORDER_LOG.feed)
    payment_updates = read(PAYMENT_LOG.feed)
    affected_ids = materialize(
        order_updates.select("order_id")
        .union(payment_updates.select("order_id"))
        .distinct()
    )
    orders, items, payments = (
        join_dimension(read(name), affected_ids, "order_id", "semi")
        for name in ("orders", "order_items", "order_payments")
    )
    reconciled = reconcile_sources(
        ORDER_LOG.apply(orders, order_updates),
        items,
        PAYMENT_LOG.apply(payments, payment_updates),
    )
    mart.upsert(
        reconciled.withColumn("refreshed", F.lit(True)), ["order_id"], affected_ids
    )


def _month_range_predicate(first_month: str, last_month: str) -> str:
    for month in (first_month, last_month):
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
            raise ValueError(f"A month is written yyyy-MM, not {month!r}")
    return f"order_month >= '{first_month}' AND order_month <= '{last_month}'"


def restate_months(
    mart: Table, read: Reader, first_month: str, last_month: str
) -> None:
    """Rebuild a range of the mart's month partitions, applying payment corrections only to those months' orders."""
    month_predicate = _month_range_predicate(first_month, last_month)
    start = f"TIMESTAMP_NTZ '{first_month}-01'"
    end = f"TIMESTAMP_NTZ '{last_month}-01' + INTERVAL 1 MONTH"
    orders = read("orders").where(
        f"order_purchase_timestamp >= {start} AND order_purchase_timestamp < {end}"
    )
    items, payments, updates = (
        semi_join(read(name), orders, "order_id")
        for name in ("order_items", "order_payments", PAYMENT_LOG.feed)
    )
    mart.replace_where(
        reconcile_sources(orders, items, PAYMENT_LOG.apply(payments, updates)),
        month_predicate,
    )


def summarize_status_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of order balances, returning order counts and net gaps for each old and new status pair."""
    old = before.selectExpr(
        "order_id", "recon_status AS old_status", "paid_minus_value AS old_gap"
    )
    new = after.selectExpr(
        "order_id", "recon_status AS new_status", "paid_minus_value AS new_gap"
    )
    joined = (
        old.join(new, "order_id", "full")
        .fillna(ABSENT, ["old_status", "new_status"])
        .fillna(0)
    )
    return joined.groupBy("old_status", "new_status").agg(
        F.expr("count(*) AS order_count"),
        F.expr("count_if(old_gap != new_gap) AS changed_count"),
        money.total("old_gap").alias("old_net_gap"),
        money.total("new_gap").alias("new_net_gap"),
    )


def incremental_mart_refresh(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Refresh the mart at ``out`` for only the orders in either change log, creating the mart first if needed."""
    mart = Table(spark, out or new_scratch_path(spark, "mart"))
    if not mart.exists():
        mart.replace(read_or_build_mart(spark, root))
    refresh_orders(mart, partial(read_source, spark, root))
    return mart.read().fillna({"refreshed": False})


def backfill_mart_months(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    first_month: str = "2023-10",
    last_month: str = "2023-12",
) -> DataFrame:
    """Restate the open months of the mart at ``out`` from corrected payments, and summarize it by month.

    A new mart is first built from the landed sources, partitioned by month. Closed months are not rewritten.
    """
    is_open = _month_range_predicate(first_month, last_month)
    mart = Table(spark, out or new_scratch_path(spark, "mart-by-month"))
    if not mart.exists():
        mart.replace(read_or_build_mart(spark, root), partition_by="order_month")
    restate_months(mart, partial(read_source, spark, root), first_month, last_month)
    return (
        mart.read()
        .groupBy("order_month", "recon_status")
        .agg(
            F.expr("count(*) AS order_count"),
            money.total("total_paid").alias("total_paid"),
            money.total("paid_minus_value").alias("net_gap"),
            F.expr(f"({is_open}) IS TRUE AS restated"),
        )
    )


def mart_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the reconciliation breaks that payment corrections resolve or cause, and their effect on net gaps."""
    corrected_payments = stage_source(
        "order_payments", read_source_with_changes(spark, root, PAYMENT_LOG)
    )
    return summarize_status_transitions(
        order_balances(spark, root),
        compute_order_balances(stg_order_items(spark, root), corrected_payments),
    )
