"""Publish dashboard panels and named reports from a stored mart."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.models.reconciliation import read_or_build_mart, read_stored_mart
from paytally.operators.rows import union_by_name
from paytally.plans.refresh import refresh_orders
from paytally.reports import breaks
from paytally.reports.dashboard import DEFAULT_SELECTION, Dashboard, FacetSelection
from paytally.session import run_concurrently
from paytally.sources.landed import read_source
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table
from paytally.sources.versions import publishing

# Reports that depend only on the mart. Those named report_* use the facet selection; the rest cover the full mart.
REPORTS: dict[str, Callable[[Dashboard], DataFrame]] = {
    "status_triage": lambda dashboard: breaks.summarize_by_status(dashboard.mart),
    "daily_gap_trend": lambda dashboard: breaks.compute_daily_trend(dashboard.mart),
    "break_aging": lambda dashboard: breaks.age_breaks(dashboard.mart),
    "largest_breaks_per_month": lambda dashboard: breaks.find_largest_breaks(
        dashboard.mart
    ),
    "approx_gap_quantiles": lambda dashboard: breaks.compute_gap_quantiles(
        dashboard.mart
    ),
    "report_facets": Dashboard.facets,
    "report_filtered": Dashboard.selected_orders,
    "report_kpis": Dashboard.headline,
    "report_status_counts": lambda dashboard: dashboard.counts_by("recon_status"),
    "report_method_counts": lambda dashboard: dashboard.counts_by(
        "dominant_payment_type"
    ),
    "report_monthly_gap": Dashboard.monthly_gap,
    "report_underpaid_queue": Dashboard.underpaid_queue,
    "report_facet_cube": Dashboard.cube,
}

# The label, order count and amount expressions used to compare each report across two versions of the mart.
_SUMMARY_COLUMNS = {
    "status_triage": ("recon_status", "order_count", "net_gap"),
    "report_method_counts": ("dominant_payment_type", "order_count", "double(NULL)"),
    "report_monthly_gap": ("order_month", "bigint(NULL)", "abs_gap"),
    "break_aging": ("concat(recon_status, '/', age_bucket)", "order_count", "abs_gap"),
    "report_underpaid_queue": ("order_id", "1L", "paid_minus_value"),
}


def _published(
    spark: SparkSession, results: Mapping[str, DataFrame], out: str
) -> dict[str, DataFrame]:
    with publishing(spark, out) as folder:
        run_concurrently(
            spark, lambda name: results[name].write.parquet(f"{folder}/{name}"), results
        )
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in results.items()
    }


def publish_dashboard(
    spark: SparkSession,
    mart_location: str,
    out: str,
    selection: FacetSelection = DEFAULT_SELECTION,
) -> dict[str, DataFrame]:
    """Write every panel for one version of the mart as a Parquet folder under ``out``, and return them by name.

    All panels are replaced atomically. Reading a panel's files in name order yields its rows in display order.
    """
    return _published(
        spark,
        Dashboard(read_stored_mart(spark, mart_location), selection).panels(),
        out,
    )


def publish_reports(
    spark: SparkSession,
    mart_location: str,
    report_names: Collection[str],
    out: str,
    selection: FacetSelection = DEFAULT_SELECTION,
) -> dict[str, DataFrame]:
    """Write each of the named ``REPORTS`` in full as a Parquet folder under ``out``, and return them by name.

    Publishing works as in ``publish_dashboard``. The reports read only the current stored mart, not the sources.
    """
    if unknown := set(report_names) - REPORTS.keys():
        raise ValueError(f"There is no report {', '.join(sorted(unknown))}")
    dashboard = Dashboard(read_stored_mart(spark, mart_location), selection)
    return _published(
        spark, {name: REPORTS[name](dashboard) for name in report_names}, out
    )


def stored_mart_reports(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Run five reports on the stored mart before and after a change log refresh, and summarize each by label."""
    out = out or new_scratch_path(spark, "mart-reports")
    mart = Table(spark, f"{out}/mart").replace(read_or_build_mart(spark, root))
    reports_by_version = {
        "initial": publish_reports(
            spark, mart.location, _SUMMARY_COLUMNS, f"{out}/initial"
        )
    }
    refresh_orders(mart, partial(read_source, spark, root))
    reports_by_version["refreshed"] = publish_reports(
        spark, mart.location, _SUMMARY_COLUMNS, f"{out}/refreshed"
    )
    group_keys = ("edition", "report", "label")
    combined = union_by_name(
        report.selectExpr(f"'{version}'", f"'{name}'", *_SUMMARY_COLUMNS[name]).toDF(
            *group_keys, "order_count", "amount"
        )
        for version, reports in reports_by_version.items()
        for name, report in reports.items()
    )
    return combined.groupBy(*group_keys).agg(
        F.expr("sum(order_count) AS order_count"), F.expr("max(amount) AS amount")
    )


def dashboard_refresh(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    selection: FacetSelection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write the mart from the landed sources, publish the dashboard from it and return the headline KPIs."""
    out = out or new_scratch_path(spark, "dashboard")
    mart = Table(spark, f"{out}/mart").replace(read_or_build_mart(spark, root))
    return publish_dashboard(spark, mart.location, f"{out}/panels", selection)[
        "headline"
    ]
