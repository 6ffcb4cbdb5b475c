"""Reconcile each order's payments against its value and classify any discrepancy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.rollups import (
    int_order_payments,
    int_order_values,
    roll_up_items,
    roll_up_payments,
)
from paytally.models.staging import (
    stage_source,
    stg_order_items,
    stg_order_payments,
    stg_orders,
)
from paytally.operators.joins import skew_left_join
from paytally.operators.rows import union_by_name
from paytally.sources.tables import Table

TOLERANCE = 0.01

# Possible values of recon_status.
STATUSES = (
    "reconciled",
    "missing_items",
    "missing_payment",
    "overpaid_or_interest",
    "underpaid",
    "voucher_reduced",
)
# Placeholder status for an order missing from one side when two snapshots of the mart are compared.
ABSENT = "absent"

RECONCILED = "recon_status = 'reconciled'"
FLAGGED = "recon_status != 'reconciled'"
UNDERPAID = "recon_status = 'underpaid'"
OVERPAID = "recon_status = 'overpaid_or_interest'"

MART_COLUMNS = (
    "order_id",
    "order_status",
    "ordered_at",
    "order_month",
    "order_value",
    "item_count",
    "total_paid",
    "payment_row_count",
    "used_voucher",
    "dominant_payment_type",
    "paid_minus_value",
    "recon_status",
)


def with_recon_status(totals: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``paid_minus_value`` and ``recon_status`` to rows with ``total_paid``, ``order_value`` and ``used_voucher``.

    Items or payments are missing only when their total is null, so a payment of 0.00 still counts. Any underpayment
    on an order with a voucher is attributed to the voucher, and any overpayment is treated as possible interest.
    """
    difference = money.round_to_cents(
        "coalesce(total_paid, 0) - coalesce(order_value, 0)"
    )
    return totals.withColumn("paid_minus_value", difference).selectExpr(
        "*",
        f"""CASE
            WHEN total_paid IS NULL THEN 'missing_payment'
            WHEN order_value IS NULL THEN 'missing_items'
            WHEN paid_minus_value > {float(tolerance)}D THEN 'overpaid_or_interest'
            WHEN paid_minus_value < -{float(tolerance)}D THEN if(used_voucher, 'voucher_reduced', 'underpaid')
            ELSE 'reconciled'
        END AS recon_status""",
    )


def _join_rollups(values: DataFrame, paid: DataFrame) -> DataFrame:
    """Return the full outer join of the two roll-ups on ``order_id``. Null keys never match.

    Spark loses the output partitioning of a full outer join and would shuffle again to join the orders.
    Using a union and aggregation instead preserves the partitioning of the roll-ups.
    """
    combined = union_by_name([values, paid])
    is_null_key_payment = F.expr("order_id IS NULL AND item_count IS NULL")
    aggregates = [
        F.max(column).alias(column)
        for column in combined.columns
        if column != "order_id"
    ]
    return (
        combined.groupBy("order_id", is_null_key_payment)
        .agg(*aggregates)
        .select(*combined.columns)
    )


def reconcile(
    orders: DataFrame, values: DataFrame, paid: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Build the reconciliation mart from staged orders and the item and payment roll-ups.

    Orders with neither items nor payments are excluded. Amounts with an unknown order id are kept, with a null
    status and month. Duplicate orders produce duplicate rows, so data quality rules can detect them.
    """
    order_details = orders.select("order_id", "order_status", "ordered_at")
    joined = skew_left_join(_join_rollups(values, paid), order_details, "order_id")
    return with_recon_status(
        joined.withColumn("order_month", wall_clock.month("ordered_at")), tolerance
    ).select(*MART_COLUMNS)


def reconcile_sources(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the reconciliation mart from orders, items and payments in their raw source schemas."""
    return reconcile(
        stage_source("orders", orders),
        roll_up_items(stage_source("order_items", items)),
        roll_up_payments(stage_source("order_payments", payments)),
    )


def compute_order_balances(
    items: DataFrame, payments: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the mart's amounts and reconciliation status per non-null ``order_id`` from staged items and payments.

    Omitting the order attributes and dominant payment type makes this a single aggregation with no join.
    That is sufficient for most analyses, and also works on streaming DataFrames.

    ``extra_aggregates`` share the same shuffle. They run over the union of an order's items and payments, where
    ``is_item`` identifies the row type and columns from the other source are null.
    """
    combined = union_by_name(
        [
            items.withColumn("is_item", F.lit(True)),
            payments.withColumn("is_item", F.lit(False)),
        ]
    )
    totals = (
        combined.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("sum(if(is_item, 1, NULL)) AS item_count"),
            money.rounded_sum("price + freight").alias("order_value"),
            F.expr("sum(if(is_item, NULL, 1)) AS payment_row_count"),
            money.rounded_sum("payment_value").alias("total_paid"),
            F.expr(
                "bool_or(if(is_item, NULL, payment_type <=> 'voucher')) AS used_voucher"
            ),
            *extra_aggregates,
        )
    )
    return with_recon_status(totals)


def read_stored_mart(spark: SparkSession, location: str) -> DataFrame:
    """Read the current state of a stored mart, including all refreshes and backfills."""
    return Table(spark, location).read().select(*MART_COLUMNS)


def read_or_build_mart(
    spark: SparkSession, root: str, mart_location: str | None = None
) -> DataFrame:
    """Read the mart from ``mart_location`` if given, otherwise build it from the landed sources."""
    if mart_location:
        return read_stored_mart(spark, mart_location)
    return reconcile(
        stg_orders(spark, root),
        int_order_values(spark, root),
        int_order_payments(spark, root),
    )


def order_balances(spark: SparkSession, root: str) -> DataFrame:
    """Run ``compute_order_balances`` on the landed sources."""
    return compute_order_balances(
        stg_order_items(spark, root), stg_order_payments(spark, root)
    )
