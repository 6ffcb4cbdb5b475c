"""Payments on canceled or unavailable orders, which reconciliation alone does not detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.dimensions import PURCHASE_COLUMNS, deduplicate_orders
from paytally.models.history import build_status_history
from paytally.models.staging import stage_source, stg_orders
from paytally.operators.as_of import join_as_of
from paytally.operators.joins import semi_join
from paytally.operators.rows import union_by_name
from paytally.plans.merging import ORDER_LOG, PAYMENT_LOG, read_source_with_changes
from paytally.sources.landed import read_source

# Statuses of orders that will not be fulfilled.
CANCELED_STATUSES = ("canceled", "unavailable")


def find_unrefunded_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the staged orders that are canceled or unavailable but still have a positive payment total."""
    is_canceled = F.lower(F.trim("order_status")).isin(*CANCELED_STATUSES)
    canceled_orders = deduplicate_orders(orders.select(*PURCHASE_COLUMNS)).where(
        is_canceled
    )
    payment_totals = payments.groupBy("order_id").agg(
        money.total("payment_value").alias("amount_held"),
        money.total("payment_value", where="payment_type = 'voucher'").alias(
            "held_in_vouchers"
        ),
    )
    return canceled_orders.join(payment_totals.where("amount_held > 0"), "order_id")


def with_order_status(
    payment_updates: DataFrame, order_updates: DataFrame, orders: DataFrame
) -> DataFrame:
    """Deduplicate payment updates and add ``order_status`` and ``status_since`` with an as-of join.

    Updates before an order's first logged change get its staged status and a null ``status_since``.
    """
    update_columns = (
        "update_id",
        "order_id",
        "payment_sequential",
        "change_kind",
        "payment_value",
        "changed_at",
    )
    initial_orders = deduplicate_orders(
        semi_join(orders.select(*PURCHASE_COLUMNS), payment_updates, "order_id")
    )
    status_history = build_status_history(order_updates).select(
        "order_id", "version", "order_status", "valid_from"
    )
    versions = union_by_name(
        [
            status_history,
            initial_orders.selectExpr("order_id", "0L AS version", "order_status"),
        ]
    )
    updates_with_status = join_as_of(
        payment_updates.select(*update_columns).distinct(),
        versions,
        "order_id",
        "changed_at",
        "update_id",
    )
    return updates_with_status.selectExpr(
        *update_columns, "order_status", "valid_from AS status_since"
    )


def refunds_due(spark: SparkSession, root: str) -> DataFrame:
    """Return canceled and unavailable orders that are not fully refunded after applying both change logs."""
    orders, payments = (
        stage_source(log.source, read_source_with_changes(spark, root, log))
        for log in (ORDER_LOG, PAYMENT_LOG)
    )
    return find_unrefunded_orders(orders, payments)


def payment_update_context(spark: SparkSession, root: str) -> DataFrame:
    """Return each payment update with its point-in-time order status, to find charges after a cancellation."""
    payment_updates, order_updates = (
        read_source(spark, root, log.feed) for log in (PAYMENT_LOG, ORDER_LOG)
    )
    return with_order_status(payment_updates, order_updates, stg_orders(spark, root))
