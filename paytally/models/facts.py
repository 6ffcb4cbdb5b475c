"""The central fact table of the star schema: order line items enriched with dimension attributes.

Each dimension is first deduplicated on its join key, so lookups preserve the row count. Every lookup
shuffles all line items, so jobs should join only the dimensions they need.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import (
    PURCHASE_COLUMNS,
    UNKNOWN_CATEGORY,
    attach_buyers,
    dim_products,
    seller_states,
)
from paytally.models.staging import (
    stg_customers,
    stg_order_items,
    stg_orders,
    stg_sellers,
)
from paytally.operators.joins import join_dimension
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table


def with_category(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` from the product dimension, taking the minimum per product and defaulting to ``unknown``."""
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    return join_dimension(line_items, categories, "product_id").fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def with_parties(
    line_items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add the order date and status, buyer id, and buyer and seller states from staged sources."""
    order_details = attach_buyers(orders.select(*PURCHASE_COLUMNS), customers).select(
        "order_id",
        wall_clock.day("ordered_at").alias("order_date"),
        "order_status",
        "customer_unique_id",
        F.col("state").alias("customer_state"),
    )
    # The order columns are the widest, so join them last to avoid shuffling them again.
    return join_dimension(
        join_dimension(line_items, seller_states(sellers), "seller_id"),
        order_details,
        "order_id",
    )


def item_facts(spark: SparkSession, root: str) -> DataFrame:
    """Build the order item fact table from the landed sources, without writing it."""
    items = stg_order_items(spark, root).drop("shipping_limit_at")
    line_items = with_category(
        items.withColumn("line_value", money.round_to_cents("price + freight")),
        dim_products(spark, root),
    )
    facts = with_parties(
        line_items,
        stg_orders(spark, root),
        stg_customers(spark, root),
        stg_sellers(spark, root),
    )
    return facts.selectExpr(
        "* EXCEPT (category, seller_state)", "category", "seller_state"
    )


def fact_order_items(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write all line items with their date, buyer, category and seller location to ``out``, and return the rows."""
    return (
        Table(spark, out or new_scratch_path(spark, "item-fact"))
        .replace(item_facts(spark, root))
        .read()
    )
