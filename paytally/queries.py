"""Registry of named queries. Each takes a SparkSession and a root directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from paytally.investigations import (
    audit,
    cancellations,
    matching,
    networks,
    settlement,
    shortfalls,
    surpluses,
)
from paytally.learning import (
    anomalies,
    break_risk,
    categories,
    freight,
    review_text,
    segments,
    themes,
)
from paytally.models import dimensions, facts, history, replay, rollups, staging
from paytally.plans import (
    build,
    extracts,
    handover,
    landing,
    mart_audit,
    merging,
    model_sql,
    quarantine,
    refresh,
    reporting,
)
from paytally.quality import audits, consistency, profiles, suite
from paytally.reports import breaks, buyers, closing, dashboard, lanes, sales
from paytally.sources import csv_schema
from paytally.streaming import balances, intake, monitors

_ALL_QUERIES = (
    build.fct_order_reconciliation,
    build.gated_model_build,
    build.csv_to_mart,
    extracts.sample_manifest,
    extracts.coherent_sample_export,
    extracts.sample_build_check,
    extracts.sample_orders,
    extracts.sample_children,
    extracts.sample_parents,
    extracts.underpaid_case_extract,
    extracts.reviews_csv_round_trip,
    landing.land_sources,
    landing.ingest_orders_csv,
    landing.ingest_reviews_csv,
    merging.merge_order_updates,
    merging.merge_payment_updates,
    quarantine.quarantine_bad_orders,
    refresh.incremental_mart_refresh,
    refresh.backfill_mart_months,
    refresh.mart_status_transitions,
    reporting.dashboard_refresh,
    reporting.stored_mart_reports,
    mart_audit.stored_mart_audit,
    model_sql.sql_over_models,
    handover.publish_plain_tables,
    csv_schema.infer_csv_schema,
    csv_schema.csv_type_violations,
    dimensions.dim_customers,
    dimensions.dim_products,
    dimensions.dim_orders,
    dimensions.dim_date,
    facts.fact_order_items,
    history.customer_address_history,
    history.order_status_history,
    replay.order_balance_history,
    replay.recon_status_history,
    rollups.int_order_values,
    rollups.int_order_payments,
    rollups.dominant_payment_type,
    rollups.payment_method_ranking,
    staging.stg_orders,
    staging.stg_customers,
    staging.stg_order_items,
    staging.stg_order_payments,
    staging.stg_order_reviews,
    staging.stg_products,
    staging.stg_sellers,
    staging.stg_category_translation,
    audits.dq_grain_conflicts,
    audits.dq_order_timeline,
    audits.source_freshness,
    audits.control_totals,
    consistency.dq_foreign_keys,
    consistency.dq_spelling_variants,
    consistency.payment_mix_drift,
    profiles.staging_views,
    profiles.profile_tables,
    profiles.approx_column_profile,
    profiles.approx_hot_keys,
    suite.dq_suite,
    suite.dq_unique,
    suite.dq_not_null,
    suite.dq_accepted_values,
    suite.dq_between,
    suite.dq_relationships,
    breaks.status_triage,
    breaks.daily_gap_trend,
    breaks.break_aging,
    breaks.largest_breaks_per_month,
    breaks.approx_gap_quantiles,
    breaks.location_reconciliation,
    closing.monthly_trial_balance,
    closing.tolerance_sensitivity,
    closing.break_roll_forward,
    closing.break_durations,
    buyers.buyer_cohorts,
    buyers.approx_monthly_buyers,
    dashboard.report_facets,
    dashboard.report_filtered,
    dashboard.report_kpis,
    dashboard.report_status_counts,
    dashboard.report_method_counts,
    dashboard.report_monthly_gap,
    dashboard.report_underpaid_queue,
    dashboard.report_facet_cube,
    sales.category_monthly_revenue,
    sales.installment_receivables,
    sales.seller_scorecard,
    lanes.delivery_lane_performance,
    sales.review_scores_by_status,
    audit.stratified_audit_sample,
    matching.stray_payment_matching,
    matching.split_payment_matching,
    networks.linked_order_netting,
    networks.shortfall_networks,
    networks.seller_risk_propagation,
    settlement.payment_line_allocation,
    settlement.seller_gap_attribution,
    settlement.seller_payouts,
    shortfalls.underpaid_discount_triage,
    shortfalls.payment_sequence_gaps,
    shortfalls.repeat_underpayers,
    surpluses.installment_interest_profile,
    surpluses.installment_rate_fit,
    surpluses.double_charge_suspects,
    cancellations.refunds_due,
    cancellations.payment_update_context,
    balances.stream_reconciliation,
    balances.stream_underpaid_queue,
    intake.stream_land_sources,
    intake.stream_quality_gate,
    monitors.stream_daily_payment_volume,
    monitors.stream_refund_watch,
    monitors.stream_payment_bursts,
    anomalies.payment_anomaly_ranking,
    break_risk.break_risk_model,
    categories.product_category_inference,
    freight.freight_estimate_model,
    review_text.low_review_model,
    themes.billing_complaint_topics,
    segments.buyer_segments,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _ALL_QUERIES
}
