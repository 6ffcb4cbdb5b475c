"""Cohort retention and distinct buyer reports, tracking buyers across their order-scoped customer IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import purchases
from paytally.models.staging import stg_order_payments
from paytally.quality.profiles import SKETCH_BITS
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table


def _select_order_months(orders_with_buyers: DataFrame) -> DataFrame:
    valid_orders = orders_with_buyers.where(
        "customer_unique_id IS NOT NULL AND ordered_at IS NOT NULL"
    )
    return valid_orders.select(
        "order_id",
        "customer_unique_id",
        wall_clock.month("ordered_at").alias("order_month"),
    )


def compute_cohort_retention(
    orders_with_buyers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute buyer count, order count, total paid and retention by first-purchase month and month offset."""
    payment_totals = payments.groupBy("order_id").agg(
        money.total("payment_value").alias("paid")
    )
    buyer_months = (
        _select_order_months(orders_with_buyers)
        .join(payment_totals, "order_id", "left")
        .groupBy("customer_unique_id", "order_month")
        .agg(F.expr("count(*) AS orders"), money.total("paid").alias("paid"))
    )
    # Window partitions stay small: a buyer has at most one row per month, regardless of order count.
    buyer_months = buyer_months.selectExpr(
        "*", "min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month"
    )
    offset = wall_clock.month_index("order_month") - wall_clock.month_index(
        "cohort_month"
    )
    cohorts = buyer_months.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.expr("count(*) AS buyer_count"),
        F.expr("sum(orders) AS order_count"),
        money.total("paid").alias("total_paid"),
    )
    return cohorts.selectExpr(
        "*",
        "buyer_count / max(buyer_count) OVER (PARTITION BY cohort_month) AS retention",
    )


def summarise_buyers(orders_with_buyers: DataFrame) -> DataFrame:
    """Return each month's order count and a mergeable HyperLogLog sketch of its buyers (at most 16 KB)."""
    sketch_sql = (
        f"hll_sketch_agg(xxhash64(customer_unique_id), {SKETCH_BITS}) AS buyers"
    )
    return (
        _select_order_months(orders_with_buyers)
        .groupBy("order_month")
        .agg(F.expr("count(*) AS order_count"), F.expr(sketch_sql))
    )


def estimate_buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct buyer counts."""

    def rolling_buyers_sql(lookback: str) -> str:
        window_spec = (
            f"ORDER BY month_index RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW"
        )
        return f"hll_sketch_estimate(hll_union_agg(buyers) OVER ({window_spec}))"

    return summaries.withColumn(
        "month_index", wall_clock.month_index("order_month")
    ).selectExpr(
        "order_month",
        "order_count",
        "hll_sketch_estimate(buyers) AS month_buyers",
        f"{rolling_buyers_sql('2')} AS three_month_buyers",
        f"{rolling_buyers_sql('UNBOUNDED')} AS buyers_to_date",
    )


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Report monthly retention and total paid for each first-purchase cohort."""
    return compute_cohort_retention(
        purchases(spark, root), stg_order_payments(spark, root)
    )


def approx_monthly_buyers(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write monthly buyer summaries to ``out`` and use them to estimate distinct buyers per period."""
    summary_table = Table(spark, out or new_scratch_path(spark, "buyer-summaries"))
    return estimate_buyers_by_period(
        summary_table.replace(summarise_buyers(purchases(spark, root))).read()
    )
