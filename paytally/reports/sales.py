"""Revenue, receivables and customer satisfaction reports by category, month and seller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import (
    PURCHASE_COLUMNS,
    dim_products,
    deduplicate_orders,
    seller_states,
)
from paytally.models.facts import with_category
from paytally.models.reconciliation import UNDERPAID, order_balances
from paytally.models.staging import (
    stg_order_items,
    stg_order_payments,
    stg_order_reviews,
    stg_orders,
    stg_sellers,
)
from paytally.operators.joins import join_dimension

MAX_INSTALLMENTS = 60
SCORES = range(1, 6)
_VALID_SCORE = "review_score BETWEEN 1 AND 5"


def compute_revenue_by_category(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute revenue, share of monthly revenue and month-over-month change by category and month.

    Categories and months match those in the item fact table.
    """
    order_dates = deduplicate_orders(orders.select(*PURCHASE_COLUMNS)).where(
        "ordered_at IS NOT NULL"
    )
    monthly_totals = (
        join_dimension(with_category(items, products), order_dates, "order_id", "inner")
        .groupBy("category", wall_clock.month("ordered_at").alias("order_month"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            money.total("price").alias("revenue"),
            money.total("freight").alias("freight"),
        )
    )
    previous_month_window = "PARTITION BY category ORDER BY month_index RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    helper_columns = {
        "cents": money.to_cents("revenue"),
        "month_index": wall_clock.month_index("order_month"),
    }
    return monthly_totals.withColumns(helper_columns).select(
        *monthly_totals.columns,
        F.expr(
            "try_divide(cents, sum(cents) OVER (PARTITION BY order_month)) AS revenue_share"
        ),
        money.from_cents(f"cents - sum(cents) OVER ({previous_month_window})").alias(
            "revenue_change"
        ),
    )


def schedule_receivables(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Split card payments into monthly installments and total them by order month and due month.

    Remainder cents go to the first installment. Payments are aggregated by plan length before the explode,
    which avoids generating a row for every installment of every payment.
    """
    plan_expr = f"if(installments BETWEEN 1 AND {MAX_INSTALLMENTS}, int(installments), 1) AS plan"
    card_payments = payments.where(
        "payment_type = 'credit_card' AND payment_value > 0"
    ).select(
        "order_id", F.expr(plan_expr), money.to_cents("payment_value").alias("cents")
    )
    order_months = orders.groupBy("order_id").agg(
        F.trunc(wall_clock.day("min(ordered_at)"), "month").alias("sold_in")
    )
    plan_totals = (
        join_dimension(card_payments, order_months, "order_id")
        .groupBy("sold_in", "plan")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("sum(cents div plan) AS each"),
            F.expr("sum(cents % plan) AS leftover"),
        )
    )
    return (
        plan_totals.selectExpr("*", "explode(sequence(1, plan)) AS number")
        .groupBy(
            wall_clock.month("sold_in").alias("order_month"),
            wall_clock.month("add_months(sold_in, number)").alias("due_month"),
        )
        .agg(
            F.expr("sum(payments) AS installment_count"),
            money.from_cents("sum(each + if(number = 1, leftover, 0))").alias(
                "amount_due"
            ),
        )
    )


def score_sellers(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    balances: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Compute sales, late deliveries, underpaid orders and mean review score, counting each order once per seller."""
    is_late = wall_clock.day("delivered_to_customer_at") > wall_clock.day(
        "estimated_delivery_at"
    )
    late_flags = deduplicate_orders(orders).select("order_id", is_late.alias("is_late"))
    scores = (
        reviews.where(_VALID_SCORE)
        .groupBy("order_id")
        .agg(F.expr("avg(review_score) AS score"))
    )
    order_outcomes = balances.selectExpr("order_id", f"{UNDERPAID} AS is_underpaid")
    order_outcomes = order_outcomes.join(late_flags, "order_id", "left").join(
        scores, "order_id", "left"
    )
    sales = (
        items.where("seller_id IS NOT NULL")
        .groupBy("seller_id", "order_id")
        .agg(F.expr("count(*) AS line_count"), money.total("price").alias("revenue"))
    )
    scorecards = (
        join_dimension(sales, order_outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            money.total("revenue").alias("revenue"),
            F.expr("count(order_id) AS order_count"),
            F.expr("count_if(is_late) AS late_count"),
            F.expr("count_if(is_underpaid) AS underpaid_count"),
            F.expr("avg(score) AS mean_score"),
        )
    )
    zero_fill_columns = [
        "line_count",
        "revenue",
        "order_count",
        "late_count",
        "underpaid_count",
    ]
    return (
        seller_states(sellers)
        .join(scorecards, "seller_id", "full")
        .fillna(0, zero_fill_columns)
    )


def summarize_scores_by_status(balances: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the score distribution per status from each order's latest review, breaking ties by lowest score."""
    latest_score_expr = "-max(named_struct('at', answered_at, 'negated', -review_score)).negated AS score"
    scores = (
        reviews.where(_VALID_SCORE).groupBy("order_id").agg(F.expr(latest_score_expr))
    )
    return (
        balances.join(scores, "order_id", "left")
        .groupBy("recon_status")
        .agg(
            F.expr("count(*) AS order_count"),
            *(
                F.expr(f"count_if(score = {score}) AS score_{score}")
                for score in SCORES
            ),
            F.expr("count_if(score IS NULL) AS unscored"),
            F.expr("avg(score) AS mean_score"),
        )
    )


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Report revenue, freight and order counts by category and month."""
    return compute_revenue_by_category(
        stg_order_items(spark, root), dim_products(spark, root), stg_orders(spark, root)
    )


def installment_receivables(spark: SparkSession, root: str) -> DataFrame:
    """Report card installment receivables by order month and due month."""
    return schedule_receivables(
        stg_order_payments(spark, root), stg_orders(spark, root)
    )


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Report sales, late deliveries, underpaid orders and review scores for every seller."""
    return score_sellers(
        stg_sellers(spark, root),
        stg_order_items(spark, root),
        stg_orders(spark, root),
        order_balances(spark, root),
        stg_order_reviews(spark, root),
    )


def review_scores_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Report review scores by reconciliation status to show whether payment breaks affect satisfaction."""
    return summarize_scores_by_status(
        order_balances(spark, root), stg_order_reviews(spark, root)
    )
