"""Order-level rollups for both sides of reconciliation: amount owed and amount paid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.staging import stg_order_items, stg_order_payments
from paytally.operators.ordered import build_ordered_groups, row_number

# Accepted payment methods.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Sort by amount paid descending, then by name, with nulls last in both.
_METHOD_ORDER = (
    "method_paid IS NULL",
    "-method_paid",
    "payment_type IS NULL",
    "payment_type",
)


def roll_up_items(items: DataFrame) -> DataFrame:
    """Aggregate line items per order. Items with a null price or freight are excluded from ``order_value``."""
    return items.groupBy("order_id").agg(
        F.expr("count(*) AS item_count"),
        money.rounded_sum("price").alias("items_price"),
        money.rounded_sum("freight").alias("items_freight"),
        money.rounded_sum("price + freight").alias("order_value"),
    )


def _aggregate_by_method(payments: DataFrame, method_paid: Column) -> DataFrame:
    return payments.groupBy("order_id", "payment_type").agg(
        F.expr("count(*) AS payment_row_count"), method_paid.alias("method_paid")
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total paid, voucher use and dominant (highest-amount) method.

    Payments with a null order ID form one group, which has no dominant method because it is not a real order.
    """
    per_method = _aggregate_by_method(payments, money.exact_sum("payment_value"))
    dominant_expr = f"min(struct({', '.join(_METHOD_ORDER)})).payment_type"
    return per_method.groupBy("order_id").agg(
        F.expr("sum(payment_row_count) AS payment_row_count"),
        F.expr("count(payment_type) AS distinct_payment_types"),
        F.expr("bool_or(payment_type <=> 'voucher') AS used_voucher"),
        money.rounded_sum("method_paid").alias("total_paid"),
        F.expr(f"if(order_id IS NULL, NULL, {dominant_expr}) AS dominant_payment_type"),
    )


def rank_methods(payments: DataFrame) -> DataFrame:
    """Rank each order's payment methods by amount paid; ``method_rank`` 1 is the dominant method."""
    per_method = _aggregate_by_method(payments, money.rounded_sum("payment_value"))
    groups = build_ordered_groups(
        per_method, ["order_id"], _METHOD_ORDER, census=payments
    )
    return groups.scan(method_rank=row_number()).rows.withColumn(
        "method_rank", F.expr("int(method_rank)")
    )


def int_order_values(spark: SparkSession, root: str) -> DataFrame:
    """Roll up staged line items to the amount owed per order."""
    return roll_up_items(stg_order_items(spark, root))


def int_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Roll up staged payments to the amount paid per order."""
    return roll_up_payments(stg_order_payments(spark, root))


def dominant_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Return the payment method with the highest amount paid for each order."""
    return (
        int_order_payments(spark, root)
        .where("order_id IS NOT NULL")
        .select("order_id", "dominant_payment_type")
    )


def payment_method_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Return each order's payment methods, ranked by amount paid."""
    return rank_methods(stg_order_payments(spark, root))
