"""Tests for balance history, the journal and cross-source checks, using hand-calculated cases."""

import math
from datetime import date, datetime

import pytest

from paytally.investigations.cancellations import payment_update_context, refunds_due
from paytally.investigations.settlement import seller_payouts
from paytally.models.replay import order_balance_history
from paytally.quality.consistency import dq_spelling_variants, payment_mix_drift
from paytally.reports.closing import (
    break_roll_forward,
    monthly_trial_balance,
    tolerance_sensitivity,
)
from tests.support.tables import (
    assert_rows,
    make_item,
    order,
    make_payment,
    read_rows,
    run_reference_sql,
    write_tables,
)


def on_day(day):
    return datetime(2024, 1, day)


def make_change_event(day, row, change_kind="upsert"):
    return {
        "update_id": day,
        "changed_at": on_day(day),
        "received_at": on_day(day),
        "change_kind": change_kind,
    } | row


def test_balance_history_tracks_updates_deletes_and_reinserts(spark, tmp_path):
    updates = [
        make_change_event(1, make_payment("o", 100)),
        make_change_event(2, make_payment("o", None), "delete"),
        make_change_event(3, make_payment("o", 30, "voucher")),
        make_change_event(4, make_payment("new", 7)),
    ]
    initial_payments = [make_payment("o", 40), make_payment("o", 40)]
    root = write_tables(
        tmp_path,
        order_items=[make_item("o", 100)],
        order_payments=initial_payments,
        payment_updates=updates * 2,
    )
    assert_rows(
        order_balance_history(spark, root).select(
            "order_id", "changed_at", "total_paid", "recon_status"
        ),
        [
            ("o", None, 80.0, "underpaid"),
            ("o", on_day(1), 100.0, "reconciled"),
            ("o", on_day(2), None, "missing_payment"),
            ("o", on_day(3), 30.0, "voucher_reduced"),
            ("new", None, None, "absent"),
            ("new", on_day(4), 7.0, "missing_items"),
        ],
    )
    assert_rows(
        break_roll_forward(spark, root),
        [
            (date(2024, 1, 1), 1, 0, 1, 0, 0.0),
            (date(2024, 1, 2), 0, 1, 0, 1, 100.0),
            (date(2024, 1, 3), 1, 0, 0, 1, 70.0),
            (date(2024, 1, 4), 1, 1, 0, 2, 77.0),
        ],
    )


def test_final_closing_breaks_match_corrected_mart(spark, filled_root):
    corrected_rows = [
        row
        for row in run_reference_sql(filled_root, "corrected_totals")
        if row["order_id"] is not None
    ]
    gaps = [
        abs(row["gap"]) for row in corrected_rows if row["recon_status"] != "reconciled"
    ]
    last_day = max(break_roll_forward(spark, filled_root).collect())
    assert (last_day.closing_count, last_day.closing_gap) == (
        len(gaps),
        float(sum(gaps)),
    )


def test_debits_equal_credits_in_every_month(spark, filled_root):
    monthly_totals = (
        monthly_trial_balance(spark, filled_root)
        .groupBy("order_month")
        .sum("debit", "credit")
        .collect()
    )
    assert monthly_totals and all(
        debit == pytest.approx(credit, abs=1e-6) for _, debit, credit in monthly_totals
    )


def test_cash_and_voucher_balances_sum_to_total_payments(spark, filled_root):
    accounts = (
        monthly_trial_balance(spark, filled_root)
        .where("account IN ('cash', 'vouchers')")
        .collect()
    )
    paid_cents = sum(
        round(100 * (row["payment_value"] or 0))
        for row in read_rows(filled_root, "order_payments")
    )
    assert sum(round(100 * (row.debit - row.credit)) for row in accounts) == paid_cents


def test_payouts_apply_both_change_logs_and_normalize_status(spark, tmp_path):
    root = write_tables(
        tmp_path,
        orders=[
            order("padded", order_status=" Delivered"),
            order("late", order_status="shipped"),
        ],
        order_items=[
            make_item(order_id, 10, seller_id=order_id)
            for order_id in ("padded", "late")
        ],
        order_payments=[make_payment("padded", 10), make_payment("late", 1)],
        order_updates=[make_change_event(1, order("late"))],
        payment_updates=[make_change_event(2, make_payment("late", 8))],
    )
    payouts_df = seller_payouts(spark, root).select("seller_id", "payout", "withheld")
    assert_rows(payouts_df, [("padded", 10.0, 0.0), ("late", 8.0, 2.0)])


def test_default_tolerance_counts_match_mart(spark, filled_root):
    statuses = [
        row["recon_status"] for row in run_reference_sql(filled_root, "order_balances")
    ]
    counts = tolerance_sensitivity(spark, filled_root).where("tolerance = 0.01").first()
    assert counts.reconciled_count == statuses.count("reconciled")
    assert counts.underpaid_count == statuses.count("underpaid")


def test_payouts_round_to_cents_preserve_totals_and_exclude_overpayments(
    spark, tmp_path
):
    root = write_tables(
        tmp_path,
        orders=[
            order("short"),
            order("over"),
            order("canceled", order_status="canceled"),
        ],
        order_items=[
            *(make_item("short", 10, seller_id=seller) for seller in "abc"),
            make_item("over", 10, seller_id="d"),
            make_item("canceled", 10, seller_id="e"),
        ],
        order_payments=[
            make_payment("short", 10),
            make_payment("over", 12),
            make_payment("canceled", 10),
        ],
    )
    payouts_df = seller_payouts(spark, root).select("seller_id", "payout", "withheld")
    assert_rows(
        payouts_df,
        [("a", 3.33, 6.67), ("b", 3.33, 6.67), ("c", 3.34, 6.66), ("d", 10.0, 0.0)],
    )


def test_charge_after_cancellation_is_flagged_for_refund(spark, tmp_path):
    root = write_tables(
        tmp_path,
        orders=[order("o", order_status="approved")],
        order_updates=[make_change_event(2, order("o", order_status="canceled"))],
        payment_updates=[
            make_change_event(1, make_payment("o", 50)),
            make_change_event(2, make_payment("o", None), "delete"),
            make_change_event(3, make_payment("o", 20, number=2)),
        ],
    )
    context_df = payment_update_context(spark, root).select(
        "update_id", "order_status", "status_since"
    )
    assert_rows(
        context_df,
        [(1, "approved", None), (2, "canceled", on_day(2)), (3, "canceled", on_day(2))],
    )
    assert_rows(
        refunds_due(spark, root).select("order_id", "amount_held"), [("o", 20.0)]
    )


def test_renamed_payment_type_is_reported_as_drift_and_spelling_variant(
    spark, tmp_path
):
    method_by_month = {1: "boleto", 2: "boleto", 3: "Boleto ", 5: "boleto"}
    root = write_tables(
        tmp_path,
        orders=[
            order(f"o{month}", datetime(2023, month, 9)) for month in method_by_month
        ],
        order_payments=[
            make_payment(f"o{month}", 10, method)
            for month, method in method_by_month.items()
        ],
    )
    drift_df = payment_mix_drift(spark, root).where("trait = 'payment_type'")
    full_shift_psi = 2 * 0.9999 * math.log(10_000)
    assert_rows(
        drift_df.select("order_month", "stability_index", "has_drifted"),
        [("2023-02", 0.0, False), ("2023-03", full_shift_psi, True)],
    )
    assert_rows(
        dq_spelling_variants(spark, root),
        [("raw_order_payments", "payment_type", "Boleto ", "boleto", 1)],
    )
