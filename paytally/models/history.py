"""Type 2 slowly changing dimension (SCD) history for customer addresses and order statuses."""

from pyspark.sql import DataFrame, SparkSession

from paytally.models.dimensions import ADDRESS_COLUMNS, buyer_orders, buyer_timelines
from paytally.operators.ordered import build_ordered_groups, collapse_runs
from paytally.sources.landed import read_source


def build_address_history(orders_with_buyers: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive orders to the same address into one version, marking the latest as current."""
    valid_orders = orders_with_buyers.where(
        "customer_unique_id IS NOT NULL AND ordered_at IS NOT NULL"
    )
    timelines = buyer_timelines(
        valid_orders.select(
            "customer_unique_id", "ordered_at", "order_id", *ADDRESS_COLUMNS
        )
    )
    versions = collapse_runs(timelines, ADDRESS_COLUMNS, "ordered_at")
    return versions.withColumnsRenamed(
        {"is_last": "is_current", "run_length": "order_count"}
    )


def build_status_history(order_updates: DataFrame) -> DataFrame:
    """Collapse an order's consecutive updates with the same status into one row, using event time to handle late arrivals."""
    changes = order_updates.select(
        "order_id", "changed_at", "update_id", "order_status"
    ).distinct()
    timelines = build_ordered_groups(
        changes, ["order_id"], ["changed_at", "update_id"], census=order_updates
    )
    periods = collapse_runs(timelines, ["order_status"], "changed_at")
    return periods.drop("is_last").withColumnRenamed("run_length", "update_count")


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Build each customer's SCD Type 2 address history."""
    return build_address_history(buyer_orders(spark, root))


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Convert the order change log into status validity periods for point-in-time lookups."""
    return build_status_history(read_source(spark, root, "order_updates"))
