"""Tests for matching orphan payments and overpayments to underpaid orders."""

from collections import Counter, defaultdict
from datetime import datetime

from paytally.investigations.matching import (
    BALANCING_RULES,
    split_payment_matching,
    stray_payment_matching,
)
from tests.support.tables import (
    assert_rows,
    make_item,
    order,
    make_payment,
    run_reference_sql,
    write_tables,
)


def test_orphan_payments_match_by_id_then_by_amount_in_id_order(
    spark, at_either_scale, tmp_path
):
    unpaid_ids = [f"o{i:02}" for i in range(30)]
    orphan_ids = [" O07", *(f"x{i:02}" for i in range(31))]
    root = write_tables(
        tmp_path,
        order_items=[make_item(order_id, 5) for order_id in unpaid_ids],
        order_payments=[make_payment(order_id, 5) for order_id in orphan_ids],
    )
    amount_matches = [
        (orphan_id, 5.0, matched_id, "same_amount")
        for orphan_id, matched_id in zip(
            orphan_ids[1:], sorted(set(unpaid_ids) - {"o07"})
        )
    ]
    unmatched = [(orphan_id, 5.0, None, None) for orphan_id in orphan_ids[-2:]]
    assert_rows(
        stray_payment_matching(spark, root),
        [(" O07", 5.0, "o07", "same_id"), *amount_matches, *unmatched],
    )


def test_split_matching_applies_each_rule(spark, tmp_path):
    # Order ID -> (customer, purchase day, order value, amount paid).
    orders = {
        "typo": ("ana", 1, 30, None),
        "paid for three": ("bo", 2, 10, 45),
        "second": ("bo", 2, 10, None),
        "third": ("bo", 2, 20, None),
        "earlier": ("bo", 1, 8, 6),
        "exact": ("cy", 3, 7, None),
        "large": ("di", 4, 100, None),
    }
    orphan_payments = {"TYPO": 10, "typo ": 20, "x": 7, "y": 40, "z": 50}
    payments = {
        order_id: details[3] for order_id, details in orders.items() if details[3]
    } | orphan_payments
    root = write_tables(
        tmp_path,
        orders=[
            order(order_id, datetime(2023, 1, day))
            for order_id, (_, day, _, _) in orders.items()
        ],
        customers=[
            {"customer_id": f"c-{order_id}", "customer_unique_id": details[0]}
            for order_id, details in orders.items()
        ],
        order_items=[
            make_item(order_id, details[2]) for order_id, details in orders.items()
        ],
        order_payments=[
            make_payment(order_id, amount) for order_id, amount in payments.items()
        ],
    )
    assert_rows(
        split_payment_matching(spark, root).drop("match_id"),
        [
            ("same_id", "TYPO", "typo", 10.0),
            ("same_id", "typo ", "typo", 20.0),
            ("same_checkout", "paid for three", "second", 10.0),
            ("same_checkout", "paid for three", "third", 20.0),
            ("same_buyer", "paid for three", "earlier", 2.0),
            ("same_amount", "x", "exact", 7.0),
            ("unexplained", "y", None, 40.0),
            ("unexplained", "z", None, 50.0),
            ("unexplained", "paid for three", None, 3.0),
            ("unexplained", None, "large", 100.0),
        ],
    )


def test_match_id_is_unique_per_settlement_and_null_when_unmatched(spark, tmp_path):
    amounts_due = {"a1": 70, "a2": 30, "b1": 25, "b2": 75, "c1": 500}
    orphan_payments = {"X": 40, "x": 60, "Y": 55, "y ": 45, "unrelated": 33}
    root = write_tables(
        tmp_path,
        orders=[order(order_id, datetime(2023, 1, 1)) for order_id in amounts_due],
        customers=[
            {"customer_id": f"c-{order_id}", "customer_unique_id": order_id[0]}
            for order_id in amounts_due
        ],
        order_items=[make_item(*item) for item in amounts_due.items()],
        order_payments=[make_payment(*payment) for payment in orphan_payments.items()],
    )
    matches = defaultdict(set)
    for row in split_payment_matching(spark, root).collect():
        matches[row.match_id] |= {row.from_order_id, row.to_order_id}
    assert matches.pop(None) == {"unrelated", "c1", None}
    assert sorted(matches.values(), key=min) == [
        {"X", "x", "a1", "a2"},
        {"Y", "y ", "b1", "b2"},
    ]


def test_split_matching_preserves_totals_and_exhausts_matches(spark, any_root):
    rows = split_payment_matching(spark, any_root).collect()
    net_cents = Counter()
    for row in rows:
        net_cents[row.from_order_id] += round(100 * row.amount)
        net_cents[row.to_order_id] -= round(100 * row.amount)
    del net_cents[None]
    unreconciled = [
        row
        for row in run_reference_sql(any_root, "order_balances")
        if row["recon_status"] not in ("reconciled", "voucher_reduced")
    ]
    assert net_cents == Counter(
        {row["order_id"]: int(100 * row["gap"]) for row in unreconciled}
    )

    customer_by_order = {
        row["order_id"]: row["customer_unique_id"]
        for row in run_reference_sql(any_root, "dim_orders")
    }
    surplus_ids = {row.from_order_id for row in rows if row.to_order_id is None}
    shortfall_ids = {row.to_order_id for row in rows if row.from_order_id is None}
    assert not (
        {customer_by_order.get(order_id) for order_id in surplus_ids}
        & {customer_by_order.get(order_id) for order_id in shortfall_ids}
    ) - {None}
    balanced_match_ids = {
        row.match_id for row in rows if row.match_rule in BALANCING_RULES
    }
    assert (
        not {row.from_order_id for row in rows if row.match_id in balanced_match_ids}
        & surplus_ids
    )
    assert (
        not {row.to_order_id for row in rows if row.match_id in balanced_match_ids}
        & shortfall_ids
    )
