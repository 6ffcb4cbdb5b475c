"""Dimension tables of the star schema: customers, products, orders and dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import wall_clock
from paytally.models.staging import (
    stg_category_translation,
    stg_customers,
    stg_orders,
    stg_products,
)
from paytally.operators.joins import join_dimension
from paytally.operators.ordered import OrderedGroups, build_ordered_groups, row_number
from paytally.operators.rows import deduplicate_by_key

ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")
MEASURE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")
UNKNOWN_CATEGORY = "unknown"

# Deduplication compares columns left to right, so a job can prune trailing columns without changing the result.
PURCHASE_COLUMNS = ("order_id", "customer_id", "order_status", "ordered_at")


def collapse_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate by ``customer_unique_id``, keeping the address of the lowest ``customer_id`` regardless of order date."""
    records = customers.select("customer_unique_id", "customer_id", *ADDRESS_COLUMNS)
    return deduplicate_by_key(records, "customer_unique_id").drop("customer_id")


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return products with their English category, falling back to the Portuguese name and then ``unknown``.

    Rows are not deduplicated: duplicate translations fan out the join, so data quality rules can detect them.
    """
    category_expr = f"coalesce(category_name_en, category_name_pt, '{UNKNOWN_CATEGORY}') AS category"
    return products.join(translation, "category_name_pt", "left").selectExpr(
        "product_id", category_expr, *MEASURE_COLUMNS
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per non-null ``order_id``, keeping the row that sorts first."""
    return deduplicate_by_key(orders.where("order_id IS NOT NULL"), "order_id")


def attach_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate orders and join each to its buyer and the address used for that order."""
    buyers = deduplicate_by_key(
        customers.where("customer_id IS NOT NULL"), "customer_id"
    )
    return join_dimension(
        deduplicate_orders(orders).drop("approved_at", "delivered_to_carrier_at"),
        buyers,
        "customer_id",
    )


def buyer_timelines(orders_with_buyers: DataFrame) -> OrderedGroups:
    """Group orders by buyer and sort them by ``ordered_at``, nulls last."""
    return build_ordered_groups(
        orders_with_buyers,
        ["customer_unique_id"],
        ["ordered_at IS NULL", "ordered_at", "order_id"],
    )


def with_order_number(orders_with_buyers: DataFrame) -> DataFrame:
    """Add ``order_number``, the order's sequence number for its buyer, or null if the buyer is unknown."""
    numbered = buyer_timelines(orders_with_buyers).scan(order_number=row_number()).rows
    return numbered.withColumn(
        "order_number", F.expr("if(customer_unique_id IS NULL, NULL, order_number)")
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest to the latest order date."""
    date_range = orders.agg(
        wall_clock.day("min(ordered_at)").alias("first"),
        wall_clock.day("max(ordered_at)").alias("last"),
    )
    epoch_days = date_range.selectExpr(
        "explode(sequence(unix_date(first), unix_date(last))) AS day"
    )
    dates = epoch_days.selectExpr("date_from_unix_date(day) AS calendar_date")
    return dates.withColumn(
        "order_month", wall_clock.month("calendar_date")
    ).selectExpr(
        "*",
        "year(calendar_date) AS calendar_year",
        "quarter(calendar_date) AS calendar_quarter",
        "extract(YEAROFWEEK FROM calendar_date) AS iso_year",
        "weekofyear(calendar_date) AS iso_week",
        "weekday(calendar_date) + 1 AS iso_weekday",
        "weekday(calendar_date) >= 5 AS is_weekend",
    )


def seller_states(sellers: DataFrame) -> DataFrame:
    """Return one row per non-null ``seller_id``, with its minimum ``state``."""
    return (
        sellers.where("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.expr("min(state) AS seller_state"))
    )


def buyer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Return ``dim_orders`` without ``order_number``, avoiding the per-buyer sort."""
    return attach_buyers(stg_orders(spark, root), stg_customers(spark, root))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    """Return ``buyer_orders`` without the address and delivery timestamp columns."""
    customer_keys = stg_customers(spark, root).select(
        "customer_id", "customer_unique_id"
    )
    return attach_buyers(
        stg_orders(spark, root).select(*PURCHASE_COLUMNS), customer_keys
    )


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Build the customer dimension, deduplicating order-scoped customer records by ``customer_unique_id``."""
    return collapse_customers(stg_customers(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Build the product dimension. ``category`` is never null."""
    return translate_products(
        stg_products(spark, root), stg_category_translation(spark, root)
    )


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    """Build the order dimension, with each order's buyer and per-buyer sequence number."""
    return with_order_number(buyer_orders(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Build the date dimension, covering the full range of order dates."""
    return build_date_dimension(stg_orders(spark, root))
