"""Test the reconciliation mart and dashboard against small, hand-calculated cases."""

from datetime import datetime

import pytest

from paytally.models.dimensions import dim_customers, dim_products
from paytally.models.reconciliation import read_or_build_mart, reconcile
from paytally.models.rollups import int_order_payments, int_order_values
from paytally.models.staging import stg_orders
from paytally.plans.build import fct_order_reconciliation
from paytally.plans.reporting import publish_dashboard
from paytally.reports.dashboard import Dashboard, FacetSelection
from tests.support.tables import (
    assert_rows,
    make_item,
    order,
    make_payment,
    collect_tuples,
    write_tables,
)

CARD = "credit_card"

# Order ID -> inputs (month, order value, payments), then expected gap, dominant payment type and status.
CASES = {
    "exact": (1, 100, [(CARD, 100)], 0.0, CARD, "reconciled"),
    "cent over": (1, 100, [("boleto", 100.01)], 0.01, "boleto", "reconciled"),
    "cent under": (1, 100, [("boleto", 99.99)], -0.01, "boleto", "reconciled"),
    "two cents over": (2, 100, [(CARD, 100.02)], 0.02, CARD, "overpaid_or_interest"),
    "two cents under": (
        2,
        100,
        [("debit_card", 99.98)],
        -0.02,
        "debit_card",
        "underpaid",
    ),
    "voucher and short": (
        2,
        100,
        [("voucher", 10), (CARD, 70)],
        -20.0,
        CARD,
        "voucher_reduced",
    ),
    "voucher and over": (
        2,
        100,
        [("voucher", 10), (CARD, 105)],
        15.0,
        CARD,
        "overpaid_or_interest",
    ),
    "no items": (3, None, [("boleto", 60)], 60.0, "boleto", "missing_items"),
    "no payment": (3, 100, [], -100.0, None, "missing_payment"),
    "tied methods": (3, 100, [(CARD, 50), ("boleto", 50)], 0.0, "boleto", "reconciled"),
    "vouchers add up": (
        3,
        100,
        [("voucher", 30), ("voucher", 30), (CARD, 40)],
        0.0,
        "voucher",
        "reconciled",
    ),
    "far short": (3, 100, [(CARD, 75)], -25.0, CARD, "underpaid"),
    "zero paid": (3, None, [("not_defined", 0)], 0.0, "not_defined", "missing_items"),
}


@pytest.fixture(scope="module")
def cases_root(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        orders=[
            order(order_id, datetime(2018, case[0], 5))
            for order_id, case in CASES.items()
        ]
        + [order("neither side")],
        order_items=[
            make_item(order_id, case[1] - 10, 10)
            for order_id, case in CASES.items()
            if case[1]
        ],
        order_payments=[
            make_payment(order_id, amount, method)
            for order_id, case in CASES.items()
            for method, amount in case[2]
        ],
    )


def test_reconciliation_statuses_and_tolerance_boundaries(spark, cases_root):
    mart_df = read_or_build_mart(spark, cases_root).select(
        "order_id", "paid_minus_value", "dominant_payment_type", "recon_status"
    )
    assert sorted(collect_tuples(mart_df)) == sorted(
        (order_id, *case[3:]) for order_id, case in CASES.items()
    )


def test_tolerance_can_be_widened(spark, cases_root):
    inputs = (
        model(spark, cases_root)
        for model in (stg_orders, int_order_values, int_order_payments)
    )
    boundary_df = reconcile(*inputs, tolerance=0.02).where("order_id LIKE 'two cents%'")
    assert collect_tuples(boundary_df.select("recon_status")) == [("reconciled",)] * 2


def test_panel_rows_are_sorted_in_display_order(spark, cases_root):
    dashboard = Dashboard(read_or_build_mart(spark, cases_root))
    assert collect_tuples(dashboard.headline()) == [(12, 5, 5 / 12, 2, 120.04)]
    assert collect_tuples(dashboard.counts_by("recon_status")) == [
        ("reconciled", 5, 1),
        ("missing_items", 2, 2),
        ("overpaid_or_interest", 2, 2),
        ("underpaid", 2, 2),
        ("voucher_reduced", 1, 5),
    ]
    assert collect_tuples(dashboard.monthly_gap()) == [
        ("2018-02", 35.04),
        ("2018-03", 85.0),
    ]
    queue_df = dashboard.underpaid_queue().select("order_id", "queue_rank")
    assert collect_tuples(queue_df) == [("far short", 1), ("two cents under", 2)]


def test_empty_selection_matches_no_rows_but_lists_all_facets(spark, cases_root):
    dashboard = Dashboard(
        read_or_build_mart(spark, cases_root), FacetSelection(order_status=[])
    )
    assert collect_tuples(dashboard.headline()) == [(0, 0, None, 0, 0.0)]
    assert dashboard.facets().where("facet = 'recon_status'").count() == 6


def test_all_panels_are_published_from_stored_mart(spark, cases_root, tmp_path):
    fct_order_reconciliation(spark, cases_root, str(tmp_path / "mart"))
    stored_files = sorted((tmp_path / "mart").rglob("*"))
    card_selection = FacetSelection(dominant_payment_type=[CARD])
    panels = publish_dashboard(
        spark, str(tmp_path / "mart"), str(tmp_path / "panels"), card_selection
    )
    assert collect_tuples(panels["headline"]) == [(5, 1, 0.2, 1, 60.02)]
    assert collect_tuples(panels["method_counts"]) == [(CARD, 5, 1)]
    row_counts = [
        panels[name].count()
        for name in ("facets", "status_counts", "monthly_gap", "underpaid_queue")
    ]
    assert row_counts == [12, 4, 2, 1]
    assert sorted((tmp_path / "mart").rglob("*")) == stored_files
    assert spark.sql("SELECT count(*) FROM int_order_values").first()[0] == 11


def test_item_with_null_freight_adds_to_price_total_but_not_order_value(
    spark, tmp_path
):
    root = write_tables(
        tmp_path, order_items=[make_item("o", 10, None), make_item("o", 20, 5)]
    )
    assert collect_tuples(int_order_values(spark, root)) == [("o", 2, 30.0, 5.0, 25.0)]


def test_fractional_cents_are_summed_before_rounding(spark, tmp_path):
    payments = [
        make_payment("o", 0.004),
        make_payment("o", 0.004, "boleto"),
        make_payment("refund", -1.005),
    ]
    root = write_tables(
        tmp_path, order_items=[make_item("o", 0.004)] * 2, order_payments=payments
    )
    assert_rows(
        read_or_build_mart(spark, root).select("order_value", "total_paid"),
        [(0.01, 0.01), (None, -1.01)],
    )


def test_null_payment_values_and_types(spark, tmp_path):
    root = write_tables(
        tmp_path,
        order_payments=[
            make_payment("no value", None),
            make_payment("no type", 5, None),
        ],
    )
    assert_rows(
        int_order_payments(spark, root),
        [("no value", 1, 1, False, None, CARD), ("no type", 1, 0, False, 5.0, None)],
    )


def test_null_order_ids_never_match(spark, tmp_path):
    root = write_tables(
        tmp_path,
        orders=[order(None)],
        order_items=[make_item(None, 5)],
        order_payments=[make_payment(None, 5)],
    )
    mart_df = read_or_build_mart(spark, root).select(
        "order_status", "dominant_payment_type", "recon_status"
    )
    assert_rows(
        mart_df, [(None, None, "missing_payment"), (None, None, "missing_items")]
    )


def test_dim_customers_uses_address_of_lexicographically_smallest_id(spark, tmp_path):
    customers = [
        {
            "customer_id": customer_id,
            "customer_unique_id": "u",
            "customer_city": f"{customer_id}",
        }
        for customer_id in ("c2", None, "c10")
    ]
    assert collect_tuples(
        dim_customers(spark, write_tables(tmp_path, customers=customers))
    ) == [("u", None, "c10", None)]


def test_categories_fall_back_and_are_not_deduplicated(spark, tmp_path):
    root = write_tables(
        tmp_path,
        products=[
            {"product_id": "p", "product_category_name": name}
            for name in ("velas", "sinos", None)
        ],
        category_translation=[
            {"product_category_name": "velas", "product_category_name_english": name}
            for name in ("candles", "sails")
        ],
    )
    assert_rows(
        dim_products(spark, root).select("category"),
        [("candles",), ("sails",), ("sinos",), ("unknown",)],
    )
