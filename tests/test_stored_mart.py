"""Tests for reports, audits and SQL on a stored mart, and for detecting missing or out-of-range input."""

from datetime import datetime

import pytest

from paytally.cli import main
from paytally.plans.build import build_without_tests, fct_order_reconciliation
from paytally.plans.mart_audit import audit_mart
from paytally.plans.model_sql import run_model_query
from paytally.plans.reporting import REPORTS, publish_reports
from paytally.queries import QUERIES
from paytally.reports.dashboard import FacetSelection
from paytally.sources.tables import Table
from tests.support.tables import (
    add_rows,
    assert_rows,
    make_item,
    order,
    make_payment,
    write_tables,
)


@pytest.fixture
def root(tmp_path):
    return write_tables(
        tmp_path / "in",
        orders=[order(order_id, datetime(2023, 1, 1)) for order_id in "abc"],
        order_items=[make_item(order_id, 10) for order_id in "abc"],
        order_payments=[
            make_payment("a", 10),
            make_payment("b", 7, "boleto"),
            make_payment("c", 6),
        ],
    )


@pytest.fixture
def mart(spark, root, tmp_path):
    fct_order_reconciliation(spark, root, str(tmp_path / "mart"))
    return Table(spark, str(tmp_path / "mart"))


def test_reports_and_control_totals_reflect_row_deleted_from_stored_mart(
    spark, root, mart
):
    mart.replace(mart.read().where("order_id != 'c'"))
    queue_df = QUERIES["report_underpaid_queue"](
        spark, "no sources here", mart=mart.location
    )
    assert_rows(queue_df.select("order_id"), [("b",)])
    totals_df = QUERIES["control_totals"](spark, root, mart=mart.location).select(
        "side", "amount_difference", "balanced"
    )
    assert_rows(totals_df, [("items", -10, False), ("payments", -6, False)])


def test_publishes_named_reports_with_facet_selection(spark, mart, tmp_path):
    output_dir = str(tmp_path / "reports")
    reports = publish_reports(
        spark,
        mart.location,
        REPORTS,
        output_dir,
        FacetSelection(dominant_payment_type=["boleto"]),
    )
    assert {name for name in QUERIES if name.startswith("report_")} <= reports.keys()
    assert_rows(reports["report_filtered"].select("order_id", "abs_gap"), [("b", 3.0)])
    assert_rows(
        reports["status_triage"].select("recon_status", "order_count"),
        [("reconciled", 1), ("underpaid", 2)],
    )
    with pytest.raises(ValueError, match="no report typo"):
        publish_reports(spark, mart.location, ["typo"], output_dir)
    assert (
        main(["reports", str(tmp_path / "nothing"), output_dir, "status_triage"]) == 2
    )


def test_audit_reports_missing_extra_duplicate_and_stale_orders(spark, root, mart):
    assert main(["audit", mart.location, root]) == 0
    mart_df = mart.read()
    mart.replace(
        mart_df.union(mart_df.where("order_id = 'a'")).replace(
            {"c": "x", "boleto": "voucher"}
        )
    )
    assert_rows(
        audit_mart(spark, mart.location, root).findings,
        [
            ("a", "different", 2, 1, "(none)", 0.0),
            ("b", "different", 1, 1, "dominant_payment_type", 0.0),
            ("c", "missing", 0, 1, None, 4.0),
            ("x", "extra", 1, 0, None, -4.0),
        ],
    )
    assert main(["audit", mart.location, root]) == 1


def test_new_session_queries_fresh_views_and_stored_mart(spark, root, tmp_path):
    build_dir = str(tmp_path / "build")
    output_dir = str(tmp_path / "answer")
    assert main(["sql", build_dir, "SELECT 1"]) == 2
    build_without_tests(spark, root, build_dir)
    add_rows(root, "order_payments", [make_payment("b", 3, number=2)])
    query = """
        SELECT order_id, fresh.total_paid, stored.total_paid AS stored_paid
        FROM int_order_payments AS fresh JOIN fct_order_reconciliation AS stored USING (order_id)
        WHERE order_id = 'b';
    """
    run_model_query(spark.newSession(), build_dir, query, output_dir)
    assert_rows(spark.read.parquet(output_dir), [("b", 10.0, 7.0)])
    assert main(["sql", build_dir, "SELECT * FROM no_such_model"]) == 2
    assert (
        main(["sql", build_dir, "INSERT INTO stg_orders SELECT * FROM stg_orders"]) == 2
    )


def test_missing_source_fails_freshness_check(spark, tmp_path):
    add_rows(tmp_path, "orders", [order("o", datetime(2024, 2, 29, 12))])
    freshness_df = QUERIES["source_freshness"](spark, str(tmp_path)).select(
        "age_seconds", "undated_rows", "is_fresh"
    )
    assert_rows(freshness_df, [(43200, 0, True)] + [(None, 0, False)] * 4)
    assert main(["freshness", str(tmp_path), "--at", "2024-03-01"]) == 1
    assert (
        main(["freshness", str(tmp_path), "--at", "2024-03-01", "--tables", "orders"])
        == 0
    )


def test_mart_dq_suite_and_quarantine_handle_extreme_amounts(spark, root):
    # A fake card number, mistakenly entered as the payment amount.
    card_number = 4111111111111111.0
    add_rows(
        root,
        "order_payments",
        [
            make_payment("a", card_number),
            make_payment("a", -card_number),
            make_payment("b", -1e30),
        ],
    )
    add_rows(root, "order_payments", [make_payment("c", card_number)])
    assert_rows(
        fct_order_reconciliation(spark, root).select("total_paid", "recon_status"),
        [
            (10.0, "reconciled"),
            (-1e30, "underpaid"),
            (card_number + 6, "overpaid_or_interest"),
        ],
    )
    assert_rows(
        QUERIES["dq_suite"](spark, root).where("NOT passed").select("column_name"),
        [("total_paid",)],
    )
    assert_rows(
        QUERIES["quarantine_bad_orders"](spark, root).select("order_id", "reason"),
        [("b", "negative_total")],
    )
