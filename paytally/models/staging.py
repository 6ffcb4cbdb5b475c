"""Staging models: landed sources with standardised column names and unchanged rows and values."""

from pyspark.sql import DataFrame, SparkSession

from paytally.sources.landed import read_source
from paytally.sources.schemas import SOURCES

# Maps source column names to staging names. Unlisted columns are not renamed.
STAGING_COLUMN_NAMES = {
    "order_purchase_timestamp": "ordered_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "delivered_to_carrier_at",
    "order_delivered_customer_date": "delivered_to_customer_at",
    "order_estimated_delivery_date": "estimated_delivery_at",
    "customer_zip_code_prefix": "zip_code_prefix",
    "customer_city": "city",
    "customer_state": "state",
    "order_item_id": "item_number",
    "shipping_limit_date": "shipping_limit_at",
    "freight_value": "freight",
    "payment_sequential": "payment_number",
    "payment_installments": "installments",
    "review_comment_title": "comment_title",
    "review_comment_message": "comment_message",
    "review_creation_date": "created_at",
    "review_answer_timestamp": "answered_at",
    "product_category_name": "category_name_pt",
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
    "seller_zip_code_prefix": "zip_code_prefix",
    "seller_city": "city",
    "seller_state": "state",
    "product_category_name_english": "category_name_en",
}


def stage_source(source: str, df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the source's declared columns, aliased to their staging names."""
    return df.selectExpr(
        *leading_cols,
        *(
            f"{name} AS {STAGING_COLUMN_NAMES.get(name, name)}"
            for name in SOURCES[source]
        ),
    )


def read_staged(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Read a landed source and apply the staging column names."""
    return stage_source(source, read_source(spark, root, source))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Return orders with their status and lifecycle timestamps."""
    return read_staged(spark, root, "orders")


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Return customers. ``customer_id`` is unique per order; ``customer_unique_id`` identifies the person."""
    return read_staged(spark, root, "customers")


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Return line items with their price and freight."""
    return read_staged(spark, root, "order_items")


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Return payments. An order may have several, using different methods."""
    return read_staged(spark, root, "order_payments")


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Return reviews with their score and optional free text."""
    return read_staged(spark, root, "order_reviews")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Return products with their Portuguese category name, weight and dimensions."""
    return read_staged(spark, root, "products")


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Return sellers with their shipping location."""
    return read_staged(spark, root, "sellers")


def stg_category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Return the Portuguese-to-English lookup table for category names."""
    return read_staged(spark, root, "category_translation")
