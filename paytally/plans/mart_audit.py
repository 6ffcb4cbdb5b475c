"""Audit the stored mart that consumers read against the current sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.reconciliation import (
    MART_COLUMNS,
    read_or_build_mart,
    reconcile_sources,
    read_stored_mart,
)
from paytally.models.staging import stage_source
from paytally.operators.joins import semi_join
from paytally.plans.merging import ORDER_LOG, PAYMENT_LOG, read_source_with_changes
from paytally.quality.audits import compare_control_totals
from paytally.sources.landed import read_source
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table

_COMPARED_COLUMNS = MART_COLUMNS[1:]
_AMOUNT_COLUMNS = ("order_value", "total_paid", "paid_minus_value")


@dataclass(frozen=True)
class MartAudit:
    """Audit results: the stored mart's mismatched orders, and its control totals against the current sources."""

    findings: DataFrame
    control_totals: DataFrame


def _find_mismatched_columns(row_counts: DataFrame) -> DataFrame:
    """List, per order, the columns with a value found in only the stored mart or only the expected mart."""
    string_casts = ", ".join(f"string({column})" for column in _COMPARED_COLUMNS)
    unpivoted = row_counts.selectExpr(
        "order_id",
        "stored",
        "expected",
        f"posexplode(array({string_casts})) AS (place, value)",
    )
    value_counts = unpivoted.groupBy("order_id", "place", "value").agg(
        F.expr("least(sum(stored), sum(expected)) AS on_both")
    )
    mismatched_names = (
        F.when(F.expr(f"bool_or(place = {index} AND on_both = 0)"), name)
        for index, name in enumerate(_COMPARED_COLUMNS)
    )
    return value_counts.groupBy("order_id").agg(
        F.concat_ws(", ", *mismatched_names).alias("names")
    )


def compare_marts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per order id whose rows differ in value or count between the marts. Null ids count as one id."""
    combined = stored.selectExpr(*MART_COLUMNS, "1 AS is_stored").union(
        expected.selectExpr(*MART_COLUMNS, "0")
    )
    row_counts = combined.withColumns(
        {name: money.round_to_cents(name) for name in _AMOUNT_COLUMNS}
    ).groupBy(*MART_COLUMNS)
    row_counts = materialize(
        row_counts.agg(
            F.expr("sum(is_stored) AS stored"), F.expr("sum(1 - is_stored) AS expected")
        )
    )
    mismatched = semi_join(
        row_counts, row_counts.where("stored != expected"), "order_id", nulls_match=True
    )
    order_diffs = (
        mismatched.unionByName(
            _find_mismatched_columns(mismatched), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.expr("sum(stored) AS stored_rows"),
            F.expr("sum(expected) AS expected_rows"),
            F.expr("coalesce(nullif(max(names), ''), '(none)') AS names"),
            money.total("(stored - expected) * paid_minus_value").alias(
                "gap_difference"
            ),
        )
    )
    return order_diffs.selectExpr(
        "order_id",
        "CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'extra' ELSE 'different' END AS finding",
        "stored_rows",
        "expected_rows",
        "if(stored_rows > 0 AND expected_rows > 0, names, NULL) AS differing_columns",
        "gap_difference",
    )


def audit_mart(spark: SparkSession, mart_location: str, root: str) -> MartAudit:
    """Compare every order in the stored mart with a rebuild from the sources with both change logs applied."""
    stored = read_stored_mart(spark, mart_location)
    items = read_source(spark, root, "order_items")
    orders, payments = (
        read_source_with_changes(spark, root, log) for log in (ORDER_LOG, PAYMENT_LOG)
    )
    return MartAudit(
        compare_marts(stored, reconcile_sources(orders, items, payments)),
        compare_control_totals(
            stored,
            stage_source("order_items", items),
            stage_source("order_payments", payments),
        ),
    )


def stored_mart_audit(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Return the missing, extra, duplicated or stale orders in ``<out>/mart``, creating the mart first if needed.

    The control totals are written to ``<out>/control_totals``.
    """
    out = out or new_scratch_path(spark, "mart-audit")
    mart = Table(spark, f"{out}/mart")
    if not mart.exists():
        mart.replace(read_or_build_mart(spark, root))
    audit = audit_mart(spark, mart.location, root)
    Table(spark, f"{out}/control_totals").replace(audit.control_totals)
    return audit.findings
