"""Delivery performance by shipping lane (seller state to customer state)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import buyer_orders, seller_states
from paytally.models.staging import stg_order_items, stg_sellers
from paytally.operators.joins import join_dimension

LANE_COLUMNS = ("seller_state", "customer_state")


def compute_lane_performance(
    items: DataFrame, orders_with_buyers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute delivered and late order counts, exact median and p90 delivery days, and freight per lane.

    An order counts once in each of its lanes. Orders are pre-aggregated by delivery days, so even for the
    busiest lane the percentile calculation sorts only distinct durations.
    """
    delivered_date = wall_clock.day("delivered_to_customer_at")
    estimated_date = wall_clock.day("estimated_delivery_at")
    deliveries = orders_with_buyers.where(
        "delivered_to_customer_at >= ordered_at"
    ).select(
        "order_id",
        F.col("state").alias("customer_state"),
        F.datediff(delivered_date, wall_clock.day("ordered_at")).alias("days"),
        (delivered_date > estimated_date).alias("is_late"),
    )
    items_with_state = join_dimension(items, seller_states(sellers), "seller_id")
    shipments = items_with_state.groupBy("order_id", "seller_state").agg(
        money.total("freight").alias("freight")
    )
    histogram = (
        join_dimension(shipments, deliveries, "order_id", "inner")
        .groupBy(*LANE_COLUMNS, "days")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(is_late) AS late"),
            money.total("freight").alias("freight"),
        )
    )
    lane_window = f"PARTITION BY {', '.join(LANE_COLUMNS)}"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(orders) OVER ({lane_window} ORDER BY days) AS so_far",
        f"sum(orders) OVER ({lane_window}) AS in_all",
    )
    return cumulative_counts.groupBy(*LANE_COLUMNS).agg(
        F.expr("sum(orders) AS order_count"),
        F.expr("min(if(2 * so_far >= in_all, days, NULL)) AS median_days"),
        F.expr("min(if(10 * so_far >= 9 * in_all, days, NULL)) AS p90_days"),
        F.expr("sum(late) AS late_count"),
        money.total("freight").alias("freight"),
    )


def delivery_lane_performance(spark: SparkSession, root: str) -> DataFrame:
    """Report delivery times, late deliveries and freight charges for each lane."""
    return compute_lane_performance(
        stg_order_items(spark, root),
        buyer_orders(spark, root),
        stg_sellers(spark, root),
    )
