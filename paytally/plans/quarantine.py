"""Quarantine entire orders that fail data-quality rules, so the build can continue on dirty data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.catalog import MART, Models
from paytally.models.rollups import PAYMENT_TYPES
from paytally.models.staging import read_staged
from paytally.operators.joins import join_dimension
from paytally.operators.rows import union_by_name
from paytally.quality.rules import check_rules
from paytally.quality.suite import rules_of
from paytally.session import run_concurrently
from paytally.sources.landed import read_source, write_sources
from paytally.sources.scratch import materialize, new_scratch_path, unsorted_writes
from paytally.sources.tables import Table
from paytally.sources.versions import publishing

_SOURCES = ("orders", "order_items", "order_payments")
_VERIFIED_MODELS = (
    *(f"stg_{name}" for name in _SOURCES),
    "int_order_values",
    "int_order_payments",
    MART,
)


def find_orders_to_quarantine(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order id in the staged sources that would fail a rule, with its first failure reason and row counts."""
    has_bad_type = F.isnotnull("payment_type") & ~F.col("payment_type").isin(
        *PAYMENT_TYPES
    )
    rule_inputs = [
        orders.selectExpr("order_id", "customer_id IS NULL AS lacks_customer"),
        items.selectExpr(
            "order_id", "product_id IS NULL AS lacks_product", "price + freight AS owed"
        ),
        payments.select(
            "order_id", has_bad_type.alias("has_bad_type"), "payment_value"
        ),
    ]
    order_stats = (
        union_by_name(rule_inputs)
        .groupBy("order_id")
        .agg(
            F.expr("count(lacks_customer) AS order_rows"),
            F.expr("count(lacks_product) AS item_rows"),
            F.expr("count(has_bad_type) AS payment_rows"),
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("lacks_customer", "lacks_product", "has_bad_type")
            ),
            F.least(
                money.rounded_sum("owed"), money.rounded_sum("payment_value")
            ).alias("least_total"),
        )
    )
    reason_expr = """CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN order_rows = 0 THEN 'unknown_order'
        WHEN order_rows > 1 THEN 'repeated_order'
        WHEN lacks_customer THEN 'null_customer_id'
        WHEN lacks_product THEN 'null_product_id'
        WHEN has_bad_type THEN 'bad_payment_type'
        WHEN least_total < 0 THEN 'negative_total'
    END AS reason"""
    return order_stats.selectExpr(
        "order_id", reason_expr, "order_rows", "item_rows", "payment_rows"
    ).where("reason IS NOT NULL")


def _store_verified_mart(
    spark: SparkSession, clean_sources: Mapping[str, DataFrame], location: str
) -> None:
    models = Models.over(clean_sources)

    def verify(stored: DataFrame) -> None:
        models[MART] = stored
        if (
            failed_rules := check_rules(models, rules_of(_VERIFIED_MODELS))
            .where("NOT passed")
            .collect()
        ):
            raise RuntimeError(f"Rules still fail after quarantine: {failed_rules}")

    Table(spark, location).replace(models[MART], verify=verify)


def quarantine_bad_orders(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Quarantine all rows of each invalid order, write the mart from the rest, and return the quarantined ids.

    ``<out>/quarantine`` is a landing root whose tables have the extra column ``reason``. The job fails if
    the remaining rows or their mart still violate a rule.
    """
    out = out or new_scratch_path(spark, "quarantine")
    quarantined = materialize(
        find_orders_to_quarantine(
            *(read_staged(spark, root, name) for name in _SOURCES)
        )
    )
    reasons = quarantined.select("order_id", "reason")

    def flag_quarantined_rows(name: str) -> tuple[str, DataFrame]:
        df = join_dimension(
            read_source(spark, root, name), reasons, "order_id", nulls_match=True
        )
        # Partition by the flag so quarantined rows can be read without scanning the clean ones.
        return name, materialize(
            df.withColumn("is_held", F.isnotnull("reason")), partition_by="is_held"
        )

    with unsorted_writes(spark, partitions=2):
        flagged_sources = run_concurrently(spark, flag_quarantined_rows, _SOURCES)
    with publishing(spark, f"{out}/quarantine") as folder:
        write_sources(
            {name: df.where("is_held").drop("is_held") for name, df in flagged_sources},
            folder,
        )
        _store_verified_mart(
            spark,
            {name: df.where("NOT is_held") for name, df in flagged_sources},
            f"{out}/{MART}",
        )
    return quarantined
