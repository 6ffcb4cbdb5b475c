"""Root-cause analysis of overpaid orders: installment interest and duplicate charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.reconciliation import OVERPAID, with_recon_status, order_balances
from paytally.models.rollups import roll_up_items, roll_up_payments
from paytally.models.staging import stg_order_items, stg_order_payments, stg_orders
from paytally.operators.joins import join_dimension
from paytally.operators.ordered import exact_median
from paytally.sources.scratch import reusable


def card_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return positive-value orders paid mainly by credit card, with the longest card plan as ``installments``."""
    paid = roll_up_payments(payments).where(
        "dominant_payment_type = 'credit_card' AND total_paid IS NOT NULL"
    )
    card_payments = payments.where("payment_type = 'credit_card'")
    plans = card_payments.groupBy("order_id").agg(
        F.expr("max(installments) AS installments")
    )
    return with_recon_status(
        roll_up_items(items)
        .where("order_value > 0")
        .join(paid, "order_id")
        .join(plans, "order_id")
    )


def profile_interest(card_balances: DataFrame) -> DataFrame:
    """Aggregate ``card_orders`` by installment count, with the overpaid count, amount and median markup."""
    markup = F.expr(f"if({OVERPAID}, paid_minus_value / order_value, NULL) AS markup")
    markups = reusable(card_balances.select("installments", "paid_minus_value", markup))
    plan_stats = markups.groupBy("installments").agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(markup) AS overpaid_count"),
        money.total("paid_minus_value", where="markup IS NOT NULL").alias(
            "overpaid_amount"
        ),
    )
    medians = exact_median(
        markups.where("markup IS NOT NULL"), ["installments"], "markup", "median_markup"
    )
    return join_dimension(plan_stats, medians, "installments", nulls_match=True)


def fit_monthly_rates(card_balances: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate each month's compound interest rate per extra installment from overpaid ``card_orders``.

    Fits a least-squares regression of ``ln(total_paid / order_value)`` on extra installments, with no intercept.
    """
    order_months = orders.select(
        "order_id", wall_clock.month("ordered_at").alias("order_month")
    ).dropna()
    points = card_balances.where(f"{OVERPAID} AND installments > 1").selectExpr(
        "order_id", "double(installments - 1) AS x", "ln(total_paid / order_value) AS y"
    )
    slope = "sum(x * y) / sum(x * x)"
    return (
        join_dimension(order_months.distinct(), points, "order_id", "inner")
        .groupBy("order_month")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(f"expm1({slope}) AS monthly_rate"),
            F.expr(f"try_divide({slope} * sum(x * y), sum(y * y)) AS explained_share"),
        )
    )


def find_duplicate_charges(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Find amounts charged more than once with the same payment type in overpaid orders.

    A single distinct payment number suggests a duplicate record; several suggest a duplicate charge.
    """
    charge_keys = ["order_id", "payment_type", "amount_cents"]
    duplicates = (
        payments.where("payment_type IS NOT NULL AND payment_value > 0")
        .withColumn("amount_cents", money.to_cents("payment_value"))
        .groupBy(*charge_keys)
        .agg(
            F.expr("count(*) AS charge_count"),
            F.expr("count(DISTINCT payment_number) AS distinct_numbers"),
        )
        .where("charge_count > 1")
    )
    overpaid = balances.where(OVERPAID).select(
        "order_id", money.to_cents("paid_minus_value").alias("gap_cents")
    )
    surplus_cents = "amount_cents * (charge_count - 1)"
    return join_dimension(duplicates, overpaid, "order_id", "inner").select(
        *duplicates.columns,
        money.from_cents(surplus_cents).alias("surplus"),
        F.expr(f"abs({surplus_cents} - gap_cents) <= 1 AS explains_gap"),
    )


def installment_interest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile overpaid card orders by installment count to check whether interest explains the overpayment."""
    return profile_interest(
        card_orders(stg_order_items(spark, root), stg_order_payments(spark, root))
    )


def installment_rate_fit(spark: SparkSession, root: str) -> DataFrame:
    """Report the implied interest rate and goodness of fit for each month's overpaid card orders."""
    card_balances = card_orders(
        stg_order_items(spark, root), stg_order_payments(spark, root)
    )
    return fit_monthly_rates(card_balances, stg_orders(spark, root))


def double_charge_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Report overpaid orders with a duplicate charge, and whether it explains the overpayment."""
    return find_duplicate_charges(
        stg_order_payments(spark, root), order_balances(spark, root)
    )
