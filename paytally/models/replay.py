"""Reconciliation history: each order's balance after every change in the payment log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.reconciliation import ABSENT, with_recon_status
from paytally.models.rollups import int_order_values
from paytally.operators.joins import join_dimension, semi_join
from paytally.operators.ordered import (
    build_ordered_groups,
    lag,
    running_sum,
    collapse_runs,
)
from paytally.operators.rows import union_by_name
from paytally.sources.landed import read_source
from paytally.sources.schemas import IS_DELETE

_PAYMENT_KEY = ["order_id", "payment_sequential"]
# Payment metrics needed to derive a status. All are additive, so updates can be applied as deltas.
_METRIC_COLUMNS = ("payments", "cents", "values", "vouchers")


def _payment_contributions(
    payments: DataFrame, is_active_expr: str, *extra_cols: str
) -> DataFrame:
    """Return each payment's contribution to its order's ``_METRIC_COLUMNS``; inactive rows contribute zero."""
    return payments.select(
        *_PAYMENT_KEY,
        *extra_cols,
        F.expr(f"bigint({is_active_expr}) AS payments"),
        money.to_cents(f"if({is_active_expr}, coalesce(payment_value, 0), 0)").alias(
            "cents"
        ),
        F.expr(f"bigint({is_active_expr} AND payment_value IS NOT NULL) AS values"),
        F.expr(f"bigint({is_active_expr} AND payment_type <=> 'voucher') AS vouchers"),
    )


def _compute_deltas(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute metric deltas per updated order and ``changed_at``, which is null for landed payments."""
    metric_sums = [
        F.expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in _METRIC_COLUMNS
    ]
    landed = _payment_contributions(semi_join(payments, updates, "order_id"), "TRUE")
    # Payments first seen in the log get a zero baseline, which also gives every order an initial row.
    baseline = (
        union_by_name([landed, updates.select(*_PAYMENT_KEY)])
        .groupBy(*_PAYMENT_KEY)
        .agg(*metric_sums)
    )
    changes = _payment_contributions(
        updates, f"NOT ({IS_DELETE})", "changed_at", "update_id"
    ).distinct()
    versions = build_ordered_groups(
        union_by_name([baseline, changes]),
        _PAYMENT_KEY,
        ["changed_at", "update_id"],
        census=updates,
    )
    with_previous = versions.scan(
        before=lag(f"struct({', '.join(_METRIC_COLUMNS)})")
    ).rows
    delta_sums = (
        F.expr(f"sum({metric} - coalesce(before.{metric}, 0)) AS {metric}")
        for metric in _METRIC_COLUMNS
    )
    return with_previous.groupBy("order_id", "changed_at").agg(*delta_sums)


def replay_balances(
    order_values: DataFrame, payments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each updated order's landed balance (null ``changed_at``) and its balance at each change timestamp.

    ``order_values`` is the item rollup and ``payments`` is the landed source. Each update is converted to a
    delta from the payment's previous version, so one running sum yields all of an order's balances without
    repeating the reconciliation. An order's status is ``absent`` while it has neither items nor payments.
    """
    timelines = build_ordered_groups(
        _compute_deltas(payments, updates), ["order_id"], ["changed_at"]
    )
    running_totals = timelines.scan(
        **{f"{metric}_so_far": running_sum(metric) for metric in _METRIC_COLUMNS}
    ).rows
    paid = running_totals.select(
        "order_id",
        "changed_at",
        F.expr("payments_so_far AS payment_row_count"),
        money.from_cents("if(values_so_far > 0, cents_so_far, NULL)").alias(
            "total_paid"
        ),
        F.expr("vouchers_so_far > 0 AS used_voucher"),
    )
    balances = with_recon_status(
        join_dimension(
            paid,
            order_values.select("order_id", "item_count", "order_value"),
            "order_id",
        )
    )
    status = F.expr(
        f"if(payment_row_count = 0 AND item_count IS NULL, '{ABSENT}', recon_status)"
    )
    return balances.withColumn("recon_status", status).drop(
        "used_voucher", "item_count"
    )


def build_recon_status_history(balances: DataFrame) -> DataFrame:
    """Collapse each order's consecutive ``replay_balances`` rows with the same status into one row."""
    timelines = build_ordered_groups(
        balances.select("order_id", "changed_at", "recon_status"),
        ["order_id"],
        ["changed_at"],
    )
    return (
        collapse_runs(timelines, ["recon_status"], "changed_at")
        .drop("run_length")
        .withColumnRenamed("is_last", "is_current")
    )


def order_balance_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the audit trail of each corrected order: total paid, gap and status after every change."""
    payments, updates = (
        read_source(spark, root, name) for name in ("order_payments", "payment_updates")
    )
    return replay_balances(int_order_values(spark, root), payments, updates)


def recon_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Return when each corrected order entered and left each status. The landed status has a null ``valid_from``."""
    return build_recon_status_history(order_balance_history(spark, root))
