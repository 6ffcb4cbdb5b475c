"""Consistency checks within and across sources: referential integrity, spelling variants and distribution drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import wall_clock
from paytally.models.staging import stg_order_payments, stg_orders
from paytally.operators.joins import join_dimension
from paytally.operators.rows import union_by_name
from paytally.quality.audits import union_table_reports
from paytally.sources.landed import read_source
from paytally.sources.schemas import table_name
from paytally.sources.scratch import reusable

# Each entry is (child source, join key, parent source).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("order_payments", "order_id", "orders"),
    ("order_reviews", "order_id", "orders"),
    ("products", "product_category_name", "category_translation"),
)

# The columns that reports use as grouping keys.
CATEGORICAL_COLUMNS = {
    "orders": ("order_status",),
    "customers": ("customer_city", "customer_state"),
    "order_payments": ("payment_type",),
    "products": ("product_category_name",),
    "sellers": ("seller_city", "seller_state"),
}

# Payment features monitored for drift, mapped to the SQL that bins them. Amounts use power-of-two bins.
PAYMENT_FEATURES = {
    "payment_type": "payment_type",
    "installments": "installments",
    "payment_value": "bigint(pow(2, floor(log2(payment_value))))",
}
# The conventional population stability index (PSI) threshold for investigating a shift.
DRIFT_THRESHOLD = 0.1
# Lower bound on a bin's share, so that a bin that appears or disappears adds a large but finite amount to the PSI.
_MIN_SHARE = 0.0001


def check_key_coverage(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting null foreign keys, orphaned child rows and unreferenced parent keys."""
    all_keys = union_by_name(
        [
            child.selectExpr(key, "TRUE AS is_child"),
            parent.selectExpr(key, "FALSE AS is_child"),
        ]
    )
    key_stats = all_keys.groupBy(key).agg(
        F.expr("count_if(is_child) AS children"),
        F.expr("bool_and(is_child) AS dangles"),
    )
    return key_stats.selectExpr(
        "coalesce(sum(children), 0) AS row_count",
        f"coalesce(sum(if({key} IS NULL, children, 0)), 0) AS null_rows",
        f"coalesce(sum(if({key} IS NOT NULL AND dangles, children, 0)), 0) AS dangling_rows",
        f"count_if({key} IS NOT NULL AND dangles) AS dangling_keys",
        f"count_if({key} IS NOT NULL AND children = 0) AS unused_parent_keys",
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from their most frequent spelling only in case or surrounding spaces.

    Frequency ties are broken by choosing the spelling that sorts first.
    """
    values = df.unpivot([], list(columns), "column_name", "spelling").dropna()
    spellings = values.groupBy("column_name", "spelling").agg(
        F.expr("count(*) AS occurrences"), F.expr("lower(trim(spelling)) AS plain")
    )
    canonical = F.expr("min(struct(-occurrences, spelling)).spelling AS usual_spelling")
    with_canonical = join_dimension(
        spellings,
        spellings.groupBy("plain", "column_name").agg(canonical),
        ["plain", "column_name"],
    )
    variants = with_canonical.where("spelling != usual_spelling")
    return variants.select("column_name", "spelling", "usual_spelling", "occurrences")


def compute_monthly_drift(
    df: DataFrame,
    timestamp_column: str,
    features: Mapping[str, str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the previous month, if it has rows.

    ``main_class`` is the bin that contributes most to the PSI, reported with its share in both months.
    """
    binned = df.where(f"{timestamp_column} IS NOT NULL").select(
        F.trunc(wall_clock.day(timestamp_column), "month").alias("month"),
        *(
            F.expr(f"string({bin_sql}) AS {feature}")
            for feature, bin_sql in features.items()
        ),
    )
    bin_counts = reusable(
        binned.unpivot("month", list(features), "trait", "class")
        .groupBy("month", "trait", "class")
        .count()
    )
    monthly_totals = bin_counts.groupBy("month", "trait").agg(
        F.expr("sum(count) AS size")
    )
    shares = join_dimension(
        bin_counts, monthly_totals, ["month", "trait"], "inner"
    ).selectExpr(
        "trait",
        "class",
        "stack(2, month, count, count / size, 0D, add_months(month, 1), 0L, 0D, count / size) "
        "AS (month, count, share, prior_share)",
    )
    paired_shares = shares.groupBy("month", "trait", "class").agg(
        *(F.sum(name).alias(name) for name in shares.columns[3:])
    )
    current_share, prior_share = (
        f"greatest({share}, {_MIN_SHARE}D)" for share in ("share", "prior_share")
    )
    psi_term = (
        f"({current_share} - {prior_share}) * (ln({current_share}) - ln({prior_share}))"
    )
    monthly_psi = paired_shares.groupBy(
        wall_clock.month("month").alias("order_month"), "trait"
    ).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("max(prior_share) > 0 AS has_prior"),
        F.expr(f"sum({psi_term}) AS stability_index"),
        F.expr(f"max(struct({psi_term}, class, share, prior_share)) AS main"),
    )
    return monthly_psi.where("row_count > 0 AND has_prior").selectExpr(
        "* EXCEPT (has_prior, main)",
        f"stability_index >= {float(threshold)}D AS has_drifted",
        "main.class AS main_class",
        "main.share",
        "main.prior_share",
    )


def dq_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Check the referential integrity of every foreign key between sources, including those not covered by a rule."""
    return union_by_name(
        check_key_coverage(
            read_source(spark, root, child), read_source(spark, root, parent), key
        ).selectExpr(
            f"'{table_name(child)}' AS table_name",
            f"'{key}' AS column_name",
            f"'{table_name(parent)}' AS parent_table",
            "*",
        )
        for child, key, parent in FOREIGN_KEYS
    )


def dq_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Find spelling variants that split a status, payment method, category or location across report rows."""
    reports = {
        name: find_spelling_variants(read_source(spark, root, name), columns)
        for name, columns in CATEGORICAL_COLUMNS.items()
    }
    return union_table_reports(reports)


def payment_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    """Measure monthly drift in payment methods, installments and amounts, which can indicate a broken feed."""
    order_times = (
        stg_orders(spark, root)
        .groupBy("order_id")
        .agg(F.expr("min(ordered_at) AS ordered_at"))
    )
    return compute_monthly_drift(
        join_dimension(stg_order_payments(spark, root), order_times, "order_id"),
        "ordered_at",
        PAYMENT_FEATURES,
    )
