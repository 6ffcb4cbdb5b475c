"""Allocation of order payments to line items and sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import PURCHASE_COLUMNS, deduplicate_orders
from paytally.models.reconciliation import FLAGGED, compute_order_balances
from paytally.models.staging import stage_source, stg_order_items, stg_order_payments
from paytally.operators.allocation import allocate
from paytally.operators.joins import join_dimension
from paytally.operators.ordered import group_sum, build_ordered_groups, running_sum
from paytally.operators.rows import union_by_name
from paytally.plans.merging import ORDER_LOG, PAYMENT_LOG, read_source_with_changes


def apply_payments_to_lines(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its line items in FIFO order, by payment number and item number.

    Unallocated payment amounts have a null ``item_number``; unpaid line amounts have a null ``payment_number``.
    """
    claims = items.select(
        "order_id",
        F.expr("item_number AS claim"),
        money.to_cents("price + freight").alias("cents"),
    )
    funds = payments.select(
        "order_id",
        F.expr("payment_number AS fund"),
        money.to_cents("payment_value").alias("cents"),
    )
    raw_entries = union_by_name([claims, funds]).where(
        "order_id IS NOT NULL AND coalesce(fund, claim) IS NOT NULL"
    )
    entries = (
        raw_entries.groupBy("order_id", "fund", "claim")
        .agg(F.expr("sum(cents) AS cents"))
        .where("cents > 0")
    )
    allocations = allocate(entries, ["order_id"], census=raw_entries).withColumn(
        "amount", money.from_cents("cents")
    )
    return allocations.selectExpr(
        "order_id", "fund AS payment_number", "claim AS item_number", "amount"
    )


def _with_line_cents(items: DataFrame) -> DataFrame:
    return items.where("order_id IS NOT NULL").withColumn(
        "cents", money.to_cents("price + freight")
    )


def _sales_by_order_and_seller(lines: DataFrame) -> DataFrame:
    """Sum the ``cents`` of positive-value lines per order and seller."""
    return (
        lines.where("cents > 0")
        .groupBy("order_id", "seller_id")
        .agg(F.expr("sum(cents) AS cents"))
    )


def allocate_gaps_to_sellers(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate order shortfalls and surpluses to sellers, pro rata by line value."""
    lines = _with_line_cents(items)
    balances = compute_order_balances(
        lines, payments, F.expr("sum(greatest(cents, 0)) AS order_cents")
    )
    flagged_orders = balances.where(FLAGGED).select(
        "order_id", "paid_minus_value", "order_cents"
    )
    prorated_gap = "cents / order_cents * abs(paid_minus_value)"
    return (
        join_dimension(_sales_by_order_and_seller(lines), flagged_orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS order_count"),
            money.from_cents("sum(cents)").alias("sold_value"),
            F.expr("count(paid_minus_value) AS flagged_count"),
            F.expr(f"sum(if(paid_minus_value < 0, {prorated_gap}, 0)) AS shortfall"),
            F.expr(f"sum(if(paid_minus_value > 0, {prorated_gap}, 0)) AS surplus"),
        )
    )


def compute_seller_payouts(
    items: DataFrame, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute sales and pro rata payouts for delivered orders, per seller and order month.

    An order's payout is the amount paid, capped at the value of its lines. Each seller's share is the difference
    between consecutive cumulative shares, each rounded down, so shares are whole cents and sum exactly to the
    payout. Status matching ignores case and padding.
    """
    delivered_orders = deduplicate_orders(orders.select(*PURCHASE_COLUMNS)).where(
        "lower(trim(order_status)) = 'delivered'"
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.sum(money.to_cents("payment_value")).alias("paid")
    )
    ordered_sales = build_ordered_groups(
        _sales_by_order_and_seller(_with_line_cents(items)),
        ["order_id"],
        ["seller_id"],
        census=items,
    )
    cumulative_sales = ordered_sales.scan(
        through=running_sum("cents"), whole=group_sum("cents")
    ).rows

    def cumulative_payout_sql(cumulative_cents: str) -> str:
        return f"(CAST(least(greatest(paid, 0), whole) AS DECIMAL(18)) * ({cumulative_cents})) div whole"

    payout_cents = f"({cumulative_payout_sql('through')} - {cumulative_payout_sql('through - cents')})"
    sales = join_dimension(
        cumulative_sales,
        delivered_orders.join(payment_totals, "order_id", "left"),
        "order_id",
        "inner",
    )
    return sales.groupBy(
        "seller_id", wall_clock.month("ordered_at").alias("order_month")
    ).agg(
        F.expr("count(*) AS order_count"),
        money.from_cents("sum(cents)").alias("sold_value"),
        money.from_cents(f"sum({payout_cents})").alias("payout"),
        money.from_cents(f"sum(cents - {payout_cents})").alias("withheld"),
    )


def payment_line_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Allocate payments to line items to identify unpaid lines and unallocated amounts."""
    return apply_payments_to_lines(
        stg_order_items(spark, root), stg_order_payments(spark, root)
    )


def seller_gap_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attribute each order's shortfall or surplus to its sellers for settlement."""
    return allocate_gaps_to_sellers(
        stg_order_items(spark, root), stg_order_payments(spark, root)
    )


def seller_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Compute each seller's monthly payout and the amount withheld as unpaid, after applying both change logs."""
    orders, payments = (
        stage_source(log.source, read_source_with_changes(spark, root, log))
        for log in (ORDER_LOG, PAYMENT_LOG)
    )
    return compute_seller_payouts(stg_order_items(spark, root), payments, orders)
