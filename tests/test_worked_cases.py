"""Edge-case tests for report and analysis queries, with manually calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from paytally.queries import QUERIES
from tests.support.tables import (
    assert_rows,
    make_item,
    order,
    make_payment,
    write_tables,
)

DAY = datetime(2023, 12, 31, 12)


def make_order_rows(
    name, price=10, paid=10, at=DAY, buyer=None, seller=None, **order_fields
):
    """Build the rows for a single-item order, keyed by source table."""
    return {
        "orders": [order(name, at, **order_fields)],
        "customers": [{"customer_id": f"c-{name}", "customer_unique_id": buyer}],
        "order_items": [make_item(name, price, seller_id=seller)],
        "order_payments": [] if paid is None else [make_payment(name, paid)],
    }


def make_review(order_id, score=None, at=None, review_id=None):
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_answer_timestamp": at,
    }


def make_change_event(hour, row, change_kind="upsert"):
    event_time = DAY + timedelta(hours=hour)
    return {
        "update_id": hour,
        "changed_at": event_time,
        "received_at": event_time,
        "change_kind": change_kind,
    } | row


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given orders and extra table rows, then runs the named query."""

    def run_query(name, *sales, **tables):
        for sale in sales:
            for source, rows in sale.items():
                tables[source] = [*tables.get(source, []), *rows]
        return QUERIES[name](spark, write_tables(tmp_path, **tables))

    return run_query


def test_break_aging_bucket_changes_after_30_90_and_365_days(run):
    ages = (30, 31, 90, 91, 365, 366)
    breaks = [
        make_order_rows(f"o{age}", paid=9, at=DAY - timedelta(days=age, hours=11))
        for age in ages
    ]
    aging_df = run(
        "break_aging",
        make_order_rows("latest"),
        make_order_rows("undated", paid=8, at=None),
        *breaks,
    )
    expected = [
        ("0-30", 1, 1.0),
        ("31-90", 2, 2.0),
        ("91-365", 2, 2.0),
        ("over_365", 1, 1.0),
        ("undated", 1, 2.0),
    ]
    assert_rows(aging_df.select("age_bucket", "order_count", "abs_gap"), expected)


def test_spike_requires_more_than_twice_prior_break_rate(run):
    counts_by_day = {1: (20, 5), 3: (10, 5), 4: (7, 5)}
    sales = [
        make_order_rows(
            f"{day} {i}", paid=9 if i < break_count else 10, at=datetime(2023, 1, day)
        )
        for day, (order_count, break_count) in counts_by_day.items()
        for i in range(order_count)
    ]
    assert_rows(
        run("daily_gap_trend", *sales),
        [
            (date(2023, 1, 1), 20, 5, 5.0, -5.0, None, False),
            (date(2023, 1, 2), 0, 0, 0.0, -5.0, 1 / 4, False),
            (date(2023, 1, 3), 10, 5, 5.0, -10.0, 1 / 4, False),
            (date(2023, 1, 4), 7, 5, 5.0, -15.0, 1 / 3, True),
        ],
    )


def test_largest_breaks_keeps_top_ten_with_shares_of_full_total(run):
    top_breaks_df = run(
        "largest_breaks_per_month",
        *(make_order_rows(order_id, paid=9) for order_id in "abcdefghij"),
        make_order_rows("z", paid=0),
    )
    expected = [
        (1, "z", 0.5),
        *((rank, order_id, 0.05) for rank, order_id in enumerate("abcdefghi", start=2)),
    ]
    assert_rows(top_breaks_df.select("gap_rank", "order_id", "gap_share"), expected)


def test_iso_week_53_spans_year_boundary(run):
    dim_date_df = run(
        "dim_date",
        make_order_rows("a", at=datetime(2021, 1, 3, 23)),
        make_order_rows("b", at=datetime(2021, 1, 4)),
    )
    sunday = (date(2021, 1, 3), "2021-01", 2021, 1)
    monday = (date(2021, 1, 4), "2021-01", 2021, 1)
    assert_rows(
        dim_date_df, [(*sunday, 2020, 53, 7, True), (*monday, 2021, 1, 1, False)]
    )


def test_rounding_remainder_is_allocated_to_first_installment(run):
    payments = [
        make_payment("o", 1.01, payment_installments=3),
        make_payment("unknown", 5, payment_installments=61),
    ]
    payments.append(make_payment("o", 9, "boleto"))
    receivables_df = run(
        "installment_receivables", orders=[order("o", DAY)], order_payments=payments
    )
    expected_schedule = [
        ("2023-12", "2024-01", 1, 0.35),
        ("2023-12", "2024-02", 1, 0.33),
        ("2023-12", "2024-03", 1, 0.33),
    ]
    assert_rows(receivables_df, [*expected_schedule, (None, None, 1, 5.0)])


def test_suspect_seller_threshold_includes_exactly_ten_percent_underpaid(run):
    sales = [
        make_order_rows(f"{seller}{i}", paid=9 if i < 2 else 10, seller=seller)
        for seller, order_count in (("a", 20), ("b", 21))
        for i in range(order_count)
    ]
    expected = [
        ("a0", "a0", 2, 2.0),
        ("a1", "a0", 2, 2.0),
        ("b0", "b0", 1, 1.0),
        ("b1", "b1", 1, 1.0),
    ]
    assert_rows(run("shortfall_networks", *sales), expected)


def test_corrections_resolve_add_and_remove_orders(run):
    updates = [
        make_change_event(1, make_payment("short", 10)),
        make_change_event(2, make_payment("new", 4)),
        make_change_event(3, make_payment("x", None), "delete"),
    ]
    sales = [make_order_rows("fine"), make_order_rows("short", paid=7)]
    assert_rows(
        run(
            "mart_status_transitions",
            *sales,
            order_payments=[make_payment("x", 2)],
            payment_updates=updates,
        ),
        [
            ("reconciled", "reconciled", 1, 0, 0.0, 0.0),
            ("underpaid", "reconciled", 1, 1, -3.0, 0.0),
            ("absent", "missing_items", 1, 1, 0.0, 4.0),
            ("missing_items", "absent", 1, 1, 2.0, 0.0),
        ],
    )


def test_break_duration_requires_known_start_time(run):
    paid_by_hour = {1: 5, 3: 10, 10: 5, 16: 10, 20: 5}
    updates = [
        make_change_event(hour, make_payment("o", paid))
        for hour, paid in paid_by_hour.items()
    ]
    durations_df = run(
        "break_durations",
        make_order_rows("o"),
        make_order_rows("landed short", paid=1),
        payment_updates=updates,
    )
    assert_rows(durations_df, [("underpaid", 3, 2, 6.0, 4.0)])


def test_grain_check_distinguishes_exact_duplicates_from_conflicts(run):
    orders = [order("copied")] * 3 + [
        order("split"),
        order("split", DAY),
        order("single"),
        order(None),
        order(None),
    ]
    grain_df = run("dq_grain_conflicts", orders=orders).where(
        "table_name = 'raw_orders'"
    )
    assert_rows(grain_df, [("raw_orders", 8, 2, 3, 2, 1, 2)])


def test_stage_timestamp_may_equal_but_not_precede_prior_stages(run):
    early_order = order(
        "early", DAY, order_delivered_carrier_date=DAY - timedelta(seconds=90.5)
    )
    violations_df = run(
        "dq_order_timeline",
        orders=[order("equal", DAY, order_approved_at=DAY), early_order],
    )
    expected = [
        ("order_approved_at", "missing", None),
        ("order_delivered_carrier_date", "too_early", 90),
    ]
    assert_rows(
        violations_df, [("early", "delivered", *violation) for violation in expected]
    )


def test_duplicate_order_is_double_counted_in_control_totals(run):
    totals_df = run(
        "control_totals",
        make_order_rows("twice", 10, 7),
        make_order_rows("once", 1, 1),
        orders=[order("twice")],
    )
    assert_rows(
        totals_df,
        [
            ("items", 2, 3, 1, 11.0, 21.0, 10.0, False),
            ("payments", 2, 3, 1, 8.0, 15.0, 7.0, False),
        ],
    )


def test_foreign_key_check_counts_null_dangling_and_unused_keys(run):
    payments = [
        make_payment(order_id, 1) for order_id in ("used", None, "gone", "gone")
    ]
    foreign_keys_df = run(
        "dq_foreign_keys",
        orders=[order("used"), order("unused"), order(None)],
        order_payments=payments,
    )
    metrics_df = foreign_keys_df.where("row_count = 4").select(
        "null_rows", "dangling_rows", "dangling_keys", "unused_parent_keys"
    )
    assert_rows(metrics_df, [(1, 2, 1, 1)])


def test_locations_normalize_case_and_whitespace_but_not_accents(run):
    locations = {
        "a": (" São Luís", "ma"),
        "b": ("SÃO LUÍS", "MA "),
        "c": ("sao luis", "MA"),
    }
    customers = [
        {
            "customer_id": f"c-{order_id}",
            "customer_unique_id": order_id,
            "customer_city": city,
            "customer_state": state,
        }
        for order_id, (city, state) in locations.items()
    ]
    sales = [
        make_order_rows(order_id, paid=paid) | {"customers": []}
        for order_id, paid in zip(locations, (10, 8, 15))
    ]
    assert_rows(
        run("location_reconciliation", *sales, customers=customers),
        [
            ("city", "MA", "são luís", 2, 2, 1, 2.0),
            ("city", "MA", "sao luis", 1, 1, 1, 5.0),
            ("state", "MA", None, 3, 3, 2, 7.0),
            ("total", None, None, 3, 3, 2, 7.0),
        ],
    )


def test_cohort_offset_increments_at_calendar_month_boundary(run):
    january = datetime(2023, 1, 31, 23)
    february = datetime(2023, 2, 1)
    sales = [
        make_order_rows("a", at=january, buyer="x"),
        make_order_rows("b", at=january, buyer="y"),
        make_order_rows("c", 10, None, february, "x"),
    ]
    assert_rows(
        run("buyer_cohorts", *sales),
        [("2023-01", 0, 2, 2, 20.0, 1.0), ("2023-01", 1, 1, 1, 0.0, 0.5)],
    )


def test_report_filter_matches_exactly_and_excludes_nulls(run):
    sales = [
        make_order_rows("kept", paid=8),
        make_order_rows("cased", paid=8, order_status="Delivered"),
        make_order_rows("unpaid", paid=None),
    ]
    assert_rows(
        run("report_filtered", *sales, make_order_rows("reconciled")).select(
            "order_id", "abs_gap"
        ),
        [("kept", 2.0)],
    )


def test_cube_distinguishes_grand_total_from_null_month(run):
    cube_df = run(
        "report_facet_cube",
        make_order_rows("dated"),
        make_order_rows("undated", paid=6, at=None),
    ).where("rolled_up >= 14")
    expected = [
        ("2023-12", 14, 1, 1, 0, 0.0),
        (None, 14, 1, 0, 1, 4.0),
        (None, 15, 2, 1, 1, 4.0),
    ]
    assert_rows(cube_df, [(None, None, None, *row) for row in expected])


def test_revenue_change_requires_consecutive_months(run):
    sales = [
        make_order_rows(f"o{month}", price, at=datetime(2023, month, 1))
        for month, price in {1: 10, 2: 30, 4: 5}.items()
    ]
    toy_product = {"product_id": "t", "product_category_name": "toys"}
    toy_rows = {
        "order_items": [make_item("o2", 10, product_id="t")],
        "products": [toy_product],
    }
    revenue_df = run("category_monthly_revenue", *sales, toy_rows).where(
        "category = 'unknown'"
    )
    expected = [("2023-01", 1.0, None), ("2023-02", 0.75, 20.0), ("2023-04", 1.0, None)]
    assert_rows(
        revenue_df.select("order_month", "revenue_share", "revenue_change"), expected
    )


def make_delivery_dates(delay_hours):
    return {
        "order_delivered_customer_date": DAY + timedelta(hours=delay_hours),
        "order_estimated_delivery_date": DAY,
    }


def test_scorecard_counts_distinct_orders_and_measures_lateness_by_date(run):
    sales = [
        make_order_rows("same day", seller="s", **make_delivery_dates(11)),
        make_order_rows("next day", seller="s", **make_delivery_dates(12)),
    ]
    scorecard_df = run(
        "seller_scorecard",
        *sales,
        order_items=[make_item("next day", 5, seller_id="s")],
        order_reviews=[
            make_review("same day", 5),
            make_review("next day", 1),
            make_review("next day", 2),
            make_review("next day", 9),
        ],
        sellers=[{"seller_id": "idle", "seller_state": "SP"}],
    )
    assert_rows(
        scorecard_df,
        [("s", None, 3, 25.0, 2, 1, 1, 3.25), ("idle", "SP", 0, 0.0, 0, 0, 0, None)],
    )


def test_lane_duration_percentiles_are_not_interpolated(run):
    sales = [
        make_order_rows(f"o{days}", **make_delivery_dates(24 * days))
        for days in range(-1, 10)
    ]
    lanes_df = run(
        "delivery_lane_performance", *sales, order_items=[make_item("o1", 1, 2.5)] * 2
    )
    assert_rows(lanes_df, [(None, None, 10, 4, 8, 9, 5.0)])


def test_order_uses_latest_valid_review_with_lowest_score_as_tiebreaker(run):
    reviews = [
        make_review("a", 1),
        make_review("a", 4, DAY),
        make_review("a", 3, DAY),
        make_review("a", 0, DAY + timedelta(days=1)),
    ]
    scores_df = run(
        "review_scores_by_status",
        make_order_rows("a"),
        make_order_rows("b"),
        order_reviews=reviews,
    )
    assert_rows(scores_df, [("reconciled", 2, 0, 0, 1, 0, 0, 1, 3.0)])


def test_orders_transitively_linked_by_reviews_net_out_within_one_cent(run):
    reviews = [
        make_review(order_id, review_id=review_id)
        for order_id, review_id in ("a1", "b1", "b2", "c2", "d3")
    ]
    sales = [
        make_order_rows("a", paid=14.01),
        make_order_rows("c", paid=6),
        make_order_rows("d", paid=1),
    ]
    netting_df = run("linked_order_netting", *sales, order_reviews=reviews)
    assert_rows(netting_df, [(order_id, "a", 3, 2, 0.01, True) for order_id in "abc"])


def test_risk_propagates_to_seller_through_shared_buyer(run):
    sales = [
        make_order_rows("1", paid=1, buyer="x", seller="s"),
        *(make_order_rows(seller, buyer="y", seller=seller) for seller in "st"),
    ]
    risk_x, risk_y = 1, 0
    for _ in range(10):
        risk_s, risk_t = (risk_x + risk_y) / 2, risk_y
        risk_x = 0.15 + 0.85 * risk_s
        risk_y = 0.85 * (risk_s + risk_t) / 2
    assert_rows(
        run("seller_risk_propagation", *sales),
        [("s", 2, 0.5, risk_s), ("t", 1, 0.0, risk_t)],
    )


def test_gap_is_prorated_across_positive_value_items(run):
    items = [make_item("o", 25, 5, seller_id="b"), make_item("o", -2, seller_id="c")]
    attribution_df = run(
        "seller_gap_attribution",
        make_order_rows("o", 10, 30, seller="a"),
        order_items=items,
    )
    assert_rows(
        attribution_df, [("a", 1, 10.0, 1, 2.0, 0.0), ("b", 1, 30.0, 1, 6.0, 0.0)]
    )


def test_discount_explains_shortfall_within_one_cent(run):
    paid_by_order = {"shipping": 100.01, "tenth": 94.99, "near": 94.98}
    items = [make_item(order_id, 100, 5) for order_id in paid_by_order]
    payments = [make_payment(*row) for row in paid_by_order.items()]
    triage_df = run(
        "underpaid_discount_triage", order_items=items, order_payments=payments
    )
    expected = [
        ("shipping", "free_shipping", None),
        ("tenth", "percent_discount", 10),
        ("near", "unexplained", None),
    ]
    assert_rows(
        triage_df.select("order_id", "explanation", "discount_percent"), expected
    )


def test_rate_fit_recovers_exact_compound_interest_rate(run):
    plans = {"two": (110, 2), "three": (121, 3), "single": (150, 1)}
    payments = [
        make_payment(order_id, paid, payment_installments=installments)
        for order_id, (paid, installments) in plans.items()
    ]
    fit_df = run(
        "installment_rate_fit",
        *(make_order_rows(order_id, 100, None) for order_id in plans),
        order_payments=payments,
    )
    assert_rows(fit_df, [("2023-12", 2, 0.1, 1.0)])


def test_distinguishes_duplicate_record_from_double_charge(run):
    extra_payments = [
        make_payment("copied", 10),
        make_payment("charged", 10, number=2),
        make_payment("charged", 0.02, number=3),
    ]
    suspects_df = run(
        "double_charge_suspects",
        make_order_rows("copied"),
        make_order_rows("charged"),
        order_payments=extra_payments,
    )
    expected = [
        ("copied", 1000, 2, 1, 10.0, True),
        ("charged", 1000, 2, 2, 10.0, False),
    ]
    assert_rows(suspects_df.drop("payment_type"), expected)
