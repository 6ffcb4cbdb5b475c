"""Root-cause analysis of underpaid orders and detection of repeat underpayers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.dimensions import buyer_timelines, purchases
from paytally.models.reconciliation import (
    UNDERPAID,
    compute_order_balances,
    order_balances,
)
from paytally.models.staging import stg_order_items, stg_order_payments
from paytally.operators.joins import join_dimension
from paytally.operators.ordered import build_ordered_groups, lag, running_sum

DISCOUNT_PERCENTAGES = (5, 10, 15, 20)


def explain_shortfalls(
    items: DataFrame,
    payments: DataFrame,
    percentages: Sequence[int] = DISCOUNT_PERCENTAGES,
) -> DataFrame:
    """Classify each underpaid order by whether its shortfall is within a cent of its freight or a standard discount."""
    item_totals = (
        money.rounded_sum(column).alias(f"items_{column}")
        for column in ("price", "freight")
    )
    underpaid = compute_order_balances(items, payments, *item_totals).where(UNDERPAID)
    amounts = {
        "short": "-paid_minus_value",
        "price": "items_price",
        "freight": "items_freight",
    }
    in_cents = underpaid.withColumns(
        {name: money.to_cents(amount) for name, amount in amounts.items()}
    )
    is_free_shipping = "abs(short - freight) <= 1"
    cases = (
        f"WHEN abs(100 * short - {int(pct)} * price) <= 100 THEN {int(pct)}"
        for pct in sorted(percentages)
    )
    discount = F.expr(
        f"int(CASE WHEN {is_free_shipping} THEN NULL {' '.join(cases)} END)"
    )
    return in_cents.withColumn("discount_percent", discount).selectExpr(
        "order_id",
        "-paid_minus_value AS shortfall",
        "items_price",
        "items_freight",
        f"""CASE
            WHEN {is_free_shipping} THEN 'free_shipping'
            WHEN discount_percent IS NOT NULL THEN 'percent_discount'
            ELSE 'unexplained'
        END AS explanation""",
        "discount_percent",
    )


def find_payment_sequence_gaps(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Return one row per range of missing payment numbers, with the order's status and payment difference."""
    numbered = payments.where("order_id IS NOT NULL AND payment_number >= 1")
    payment_numbers = numbered.select("order_id", "payment_number").distinct()
    ordered_groups = build_ordered_groups(
        payment_numbers, ["order_id"], ["payment_number"], census=numbered
    )
    gaps = (
        ordered_groups.scan(before=lag("payment_number"))
        .rows.selectExpr(
            "order_id",
            "coalesce(before, 0) + 1 AS first_missing",
            "payment_number - 1 AS last_missing",
        )
        .where("first_missing <= last_missing")
    )
    return join_dimension(
        gaps,
        balances.select("order_id", "recon_status", "paid_minus_value"),
        "order_id",
        "inner",
    )


def find_repeat_underpayers(
    orders_with_buyers: DataFrame, balances: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Return buyers with at least ``min_orders`` underpaid orders, with their total shortfall and longest streak."""
    shortfalls = balances.where(UNDERPAID).selectExpr(
        "order_id", "-paid_minus_value AS shortfall"
    )
    orders = orders_with_buyers.select("customer_unique_id", "ordered_at", "order_id")
    timelines = buyer_timelines(
        orders.where("customer_unique_id IS NOT NULL").join(
            shortfalls, "order_id", "left"
        )
    )
    # Gaps and islands: consecutive underpaid orders share the same running count of non-underpaid orders.
    with_streak_ids = timelines.scan(streak=running_sum("int(shortfall IS NULL)")).rows
    streaks = with_streak_ids.groupBy("customer_unique_id", "streak").agg(
        F.expr("count(*) AS orders"),
        F.expr("count(shortfall) AS underpaid"),
        money.total("shortfall").alias("shortfall"),
        F.expr("max(if(shortfall IS NULL, NULL, ordered_at)) AS last_at"),
    )
    buyer_stats = streaks.groupBy("customer_unique_id").agg(
        F.expr("sum(orders) AS order_count"),
        F.expr("sum(underpaid) AS underpaid_count"),
        money.total("shortfall").alias("total_shortfall"),
        F.expr("max(underpaid) AS longest_streak"),
        F.expr("max(last_at) AS last_underpaid_at"),
    )
    return buyer_stats.where(F.col("underpaid_count") >= min_orders)


def underpaid_discount_triage(spark: SparkSession, root: str) -> DataFrame:
    """Triage underpaid orders in the investigation queue by marking likely free shipping and discounts."""
    return explain_shortfalls(
        stg_order_items(spark, root), stg_order_payments(spark, root)
    )


def payment_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Report gaps in each order's payment sequence, which probably indicate lost payment records."""
    return find_payment_sequence_gaps(
        stg_order_payments(spark, root), order_balances(spark, root)
    )


def repeat_underpayers(spark: SparkSession, root: str) -> DataFrame:
    """Report buyers with multiple underpaid orders."""
    return find_repeat_underpayers(purchases(spark, root), order_balances(spark, root))
