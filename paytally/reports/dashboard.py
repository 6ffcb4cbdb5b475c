"""The reconciliation dashboard: facet filters, KPIs, breakdowns and the investigation queue.

Pass ``mart``, the path of a materialized mart, to a report to read from it instead of the sources.
"""

from collections.abc import Collection
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.reconciliation import (
    FLAGGED,
    RECONCILED,
    UNDERPAID,
    read_or_build_mart,
)
from paytally.operators.ordered import with_global_rank
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table


@dataclass(frozen=True)
class FacetSelection:
    """Selected values for each facet. ``None`` matches all non-null values; an empty collection matches nothing.

    The default selection therefore excludes orders without payments and orders missing from the orders source.
    """

    order_status: Collection[str] | None = None
    recon_status: Collection[str] | None = None
    dominant_payment_type: Collection[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to rows that match the selection on every facet."""
        for facet in FACETS:
            selected_values = getattr(self, facet)
            df = df.where(
                F.isnotnull(facet)
                if selected_values is None
                else F.col(facet).isin(*selected_values)
            )
        return df


FACETS = tuple(field.name for field in fields(FacetSelection))
DEFAULT_SELECTION = FacetSelection()
CARD_AND_BOLETO_BREAKS = FacetSelection(
    order_status=("delivered", "shipped", "canceled"),
    recon_status=(
        "underpaid",
        "overpaid_or_interest",
        "missing_items",
        "missing_payment",
    ),
    dominant_payment_type=("credit_card", "boleto"),
)

_QUEUE_COLUMNS = (
    "order_id",
    "order_status",
    "dominant_payment_type",
    "order_value",
    "total_paid",
    "paid_minus_value",
)


def _metric_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(orders), 0) AS order_count"),
        F.expr(f"coalesce(sum(if({RECONCILED}, orders, 0)), 0) AS reconciled_count"),
        F.expr(f"coalesce(sum(if({UNDERPAID}, orders, 0)), 0) AS underpaid_count"),
        money.total("abs_gap", where=FLAGGED).alias("flagged_gap"),
    ]


class Dashboard:
    """Builds dashboard panels from a mart and a facet selection.

    All panels except the queue are computed from ``cells``, a pre-aggregate with one row per combination of
    facets and month. Its size does not grow with order volume, so it is safe to rank and sort in a single task.
    """

    def __init__(self, mart: DataFrame, selection: FacetSelection = DEFAULT_SELECTION):
        self.mart = mart
        self.selection = selection
        self.cells = mart.groupBy(*FACETS, "order_month").agg(
            F.expr("count(*) AS orders"),
            money.total("abs(paid_minus_value)").alias("abs_gap"),
        )

    def facets(self) -> DataFrame:
        """Return the available values for each facet, regardless of the selection."""
        facet_values = self.cells.unpivot(
            [], list(FACETS), "facet", "facet_value"
        ).where("facet_value IS NOT NULL")
        sort_position = "row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS sort_position"
        return facet_values.distinct().selectExpr("*", sort_position)

    def selected_orders(self) -> DataFrame:
        """Return the mart rows that match the selection, with an ``abs_gap`` column added."""
        return self.selection.apply(self.mart).selectExpr(
            "*", "abs(paid_minus_value) AS abs_gap"
        )

    def headline(self) -> DataFrame:
        """Return one row of KPIs for the selection: total, reconciled and underpaid orders, and the flagged gap."""
        return (
            self.selection.apply(self.cells)
            .agg(*_metric_aggregates())
            .selectExpr(
                "order_count",
                "reconciled_count",
                "try_divide(reconciled_count, order_count) AS reconciled_share",
                "underpaid_count",
                "flagged_gap",
            )
        )

    def counts_by(self, facet: str) -> DataFrame:
        """Count the selected orders by facet value, in descending order. Ties share a rank."""
        counts = (
            self.selection.apply(self.cells)
            .groupBy(facet)
            .agg(F.expr("sum(orders) AS order_count"))
        )
        ranked = counts.selectExpr(
            "*", "rank() OVER (ORDER BY order_count DESC) AS count_rank"
        )
        return ranked.orderBy("count_rank", facet)

    def monthly_gap(self) -> DataFrame:
        """Sum the absolute gap of the selected flagged orders by month, omitting months with no such orders."""
        flagged = self.selection.apply(self.cells).where(
            f"{FLAGGED} AND order_month IS NOT NULL"
        )
        return (
            flagged.groupBy("order_month")
            .agg(money.total("abs_gap").alias("abs_gap"))
            .orderBy("order_month")
        )

    def underpaid_queue(self) -> DataFrame:
        """Rank the selected underpaid orders, largest shortfall first. Ties share a rank."""
        underpaid = (
            self.selection.apply(self.mart).where(UNDERPAID).select(*_QUEUE_COLUMNS)
        )
        return with_global_rank(underpaid, "paid_minus_value", "queue_rank").orderBy(
            "paid_minus_value", "order_id"
        )

    def cube(self) -> DataFrame:
        """Cube the metrics over all facets and month. ``rolled_up`` is a bitmask of the rolled-up dimensions."""
        grouped = self.selection.apply(self.cells).cube(*FACETS, "order_month")
        return grouped.agg(
            F.expr("int(grouping_id()) AS rolled_up"), *_metric_aggregates()
        )

    def panels(self) -> dict[str, DataFrame]:
        """Return all panels, materializing ``cells`` first so the mart is aggregated only once."""
        self.cells = materialize(self.cells)
        return {
            "facets": self.facets(),
            "headline": self.headline(),
            "status_counts": self.counts_by("recon_status"),
            "method_counts": self.counts_by("dominant_payment_type"),
            "monthly_gap": self.monthly_gap(),
            "underpaid_queue": self.underpaid_queue(),
        }


def report_facets(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    """Return the available values for the dashboard's three filters."""
    return Dashboard(read_or_build_mart(spark, root, mart)).facets()


def report_filtered(
    spark: SparkSession,
    root: str,
    selection: FacetSelection = CARD_AND_BOLETO_BREAKS,
    mart: str | None = None,
) -> DataFrame:
    """Return the mart rows that match the selection, each with its absolute gap."""
    return Dashboard(read_or_build_mart(spark, root, mart), selection).selected_orders()


def report_kpis(
    spark: SparkSession,
    root: str,
    selection: FacetSelection = DEFAULT_SELECTION,
    mart: str | None = None,
) -> DataFrame:
    """Return the dashboard's headline KPIs."""
    return Dashboard(read_or_build_mart(spark, root, mart), selection).headline()


def report_status_counts(
    spark: SparkSession,
    root: str,
    selection: FacetSelection = DEFAULT_SELECTION,
    mart: str | None = None,
) -> DataFrame:
    """Count the selected orders by reconciliation status."""
    return Dashboard(read_or_build_mart(spark, root, mart), selection).counts_by(
        "recon_status"
    )


def report_method_counts(
    spark: SparkSession,
    root: str,
    selection: FacetSelection = DEFAULT_SELECTION,
    mart: str | None = None,
) -> DataFrame:
    """Count the selected orders by dominant payment method."""
    return Dashboard(read_or_build_mart(spark, root, mart), selection).counts_by(
        "dominant_payment_type"
    )


def report_monthly_gap(
    spark: SparkSession,
    root: str,
    selection: FacetSelection = DEFAULT_SELECTION,
    mart: str | None = None,
) -> DataFrame:
    """Sum the absolute gap of flagged orders by month."""
    return Dashboard(read_or_build_mart(spark, root, mart), selection).monthly_gap()


def report_underpaid_queue(
    spark: SparkSession,
    root: str,
    selection: FacetSelection = DEFAULT_SELECTION,
    mart: str | None = None,
) -> DataFrame:
    """Return the investigation queue of underpaid orders, largest shortfall first."""
    return Dashboard(read_or_build_mart(spark, root, mart), selection).underpaid_queue()


def report_facet_cube(
    spark: SparkSession, root: str, out: str | None = None, mart: str | None = None
) -> DataFrame:
    """Materialize the dashboard metrics for every facet combination so that filtering avoids a mart scan."""
    cube = Dashboard(read_or_build_mart(spark, root, mart)).cube()
    return (
        Table(spark, out or new_scratch_path(spark, "facet-cube")).replace(cube).read()
    )
