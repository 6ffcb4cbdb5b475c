"""Table-level data quality checks: grain, timelines, freshness and control totals."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.reconciliation import read_or_build_mart
from paytally.models.staging import stg_order_items, stg_order_payments
from paytally.operators.rows import create_report_df, union_by_name
from paytally.sources.landed import find_source, read_source
from paytally.sources.schemas import get_schema_ddl, table_name

# The columns that should uniquely identify a row in each source.
GRAIN_KEYS = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

ORDER_STAGES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

# The timestamp column used to measure the freshness of each source or feed.
FRESHNESS_COLUMNS = {
    "orders": "order_purchase_timestamp",
    "order_reviews": "review_answer_timestamp",
    "csv_files": "delivered_at",
    "order_updates": "received_at",
    "payment_updates": "received_at",
}


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-source reports, adding ``table_name`` as the first column."""
    return union_by_name(
        report.selectExpr(f"'{table_name(name)}' AS table_name", "*")
        for name, report in reports.items()
    )


def audit_grain(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of counts that distinguishes exact duplicates from conflicting rows with the same key."""
    distinct_rows = df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    key_counts = distinct_rows.groupBy(*key_columns).agg(
        F.expr("sum(copies) AS key_rows"), F.expr("count(*) AS variants")
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return key_counts.selectExpr(
        "coalesce(sum(key_rows), 0) AS row_count",
        f"coalesce(sum(if({key_not_null}, 0, key_rows)), 0) AS null_key_rows",
        f"count_if({key_not_null}) AS distinct_keys",
        f"count_if({key_not_null} AND key_rows > 1) AS repeated_keys",
        f"count_if({key_not_null} AND variants > 1) AS conflicting_keys",
        f"coalesce(sum(if({key_not_null}, key_rows - variants, 0)), 0) AS surplus_copies",
    )


def find_timeline_violations(
    orders: DataFrame, stages: Sequence[str] = ORDER_STAGES
) -> DataFrame:
    """Return one row per order row and stage with an invalid timestamp.

    A stage is ``missing`` if it is null while a later stage is set, and ``too_early`` if it predates an earlier stage.
    """

    def max_timestamp_sql(columns: Sequence[str]) -> str:
        return (
            f"array_max(array({', '.join(['CAST(NULL AS TIMESTAMP_NTZ)', *columns])}))"
        )

    stage_structs = [
        f"named_struct('stage', '{stage}', 'reached_at', {stage}, "
        f"'earlier', {max_timestamp_sql(stages[:index])}, 'later', {max_timestamp_sql(stages[index + 1 :])})"
        for index, stage in enumerate(stages)
    ]
    violations = orders.selectExpr(
        "order_id", "order_status", f"inline(array({', '.join(stage_structs)}))"
    ).where("reached_at < earlier OR (reached_at IS NULL AND later IS NOT NULL)")
    return violations.select(
        "order_id",
        "order_status",
        "stage",
        F.expr("if(reached_at IS NULL, 'missing', 'too_early') AS problem"),
        wall_clock.seconds_between("reached_at", "earlier").alias("seconds_early"),
    )


def check_freshness(
    df: DataFrame, column: str, checked_at: datetime, allowed_age: timedelta
) -> DataFrame:
    """Return one row with the age of the latest record. Rows dated after ``checked_at`` do not count as fresh."""
    checked_at_sql = f"TIMESTAMP_NTZ '{checked_at.isoformat(sep=' ')}'"
    stats = df.selectExpr(
        f"max(if({column} <= {checked_at_sql}, {column}, NULL)) AS latest_at",
        f"count_if({column} > {checked_at_sql}) AS future_rows",
        f"count_if({column} IS NULL) AS undated_rows",
    )
    return stats.withColumn(
        "age_seconds", wall_clock.seconds_between("latest_at", checked_at_sql)
    ).selectExpr(
        "latest_at",
        "age_seconds",
        "future_rows",
        "undated_rows",
        f"(age_seconds <= {int(allowed_age.total_seconds())}) IS TRUE AS is_fresh",
    )


def compare_control_totals(
    mart: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare the row counts and amounts of the staged items and payments with the mart's totals."""
    mart_totals = mart.agg(
        F.expr("coalesce(sum(item_count), 0) AS item_rows"),
        money.total("order_value").alias("owed"),
        F.expr("coalesce(sum(payment_row_count), 0) AS payment_rows"),
        money.total("total_paid").alias("paid"),
    ).selectExpr(
        "stack(2, 'items', item_rows, owed, 'payments', payment_rows, paid) AS (side, mart_rows, mart_amount)"
    )
    source_totals = union_by_name(
        df.agg(
            F.lit(side).alias("side"),
            F.expr("count(*) AS source_rows"),
            money.total(amount).alias("source_amount"),
        )
        for side, df, amount in (
            ("items", items, "price + freight"),
            ("payments", payments, "payment_value"),
        )
    )
    difference = money.round_to_cents("mart_amount - source_amount")
    return (
        source_totals.join(mart_totals, "side")
        .withColumn("amount_difference", difference)
        .selectExpr(
            "side",
            "source_rows",
            "mart_rows",
            "mart_rows - source_rows AS row_difference",
            "source_amount",
            "mart_amount",
            "amount_difference",
            "mart_rows = source_rows AND amount_difference = 0 AS balanced",
        )
    )


def dq_grain_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Audit the grain of all eight sources, including those with composite keys."""
    return union_table_reports(
        {
            name: audit_grain(read_source(spark, root, name), key)
            for name, key in GRAIN_KEYS.items()
        }
    )


def dq_order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Find orders whose stage timestamps are out of order or skip a stage."""
    return find_timeline_violations(read_source(spark, root, "orders"))


def source_freshness(
    spark: SparkSession,
    root: str,
    checked_at: datetime = datetime(2024, 3, 1),
    allowed_age: timedelta = timedelta(hours=24),
    names: Collection[str] = tuple(FRESHNESS_COLUMNS),
) -> DataFrame:
    """Check the freshness of each named source or feed as of ``checked_at``. A missing source is reported as stale."""

    def read_or_empty(name: str) -> DataFrame:
        df = find_source(spark, root, name)
        return create_report_df(spark, [], get_schema_ddl(name)) if df is None else df

    return union_table_reports(
        {
            name: check_freshness(
                read_or_empty(name), FRESHNESS_COLUMNS[name], checked_at, allowed_age
            )
            for name in names
        }
    )


def control_totals(
    spark: SparkSession, root: str, mart: str | None = None
) -> DataFrame:
    """Reconcile the mart's row counts and amounts against staging to measure any data loss or duplication.

    The mart is read from the ``mart`` path if given, and computed otherwise.
    """
    return compare_control_totals(
        read_or_build_mart(spark, root, mart),
        stg_order_items(spark, root),
        stg_order_payments(spark, root),
    )
