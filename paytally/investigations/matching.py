"""Suggest matches between orphan or surplus payments and underpaid orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.dimensions import purchases
from paytally.models.reconciliation import order_balances
from paytally.models.staging import stg_orders
from paytally.operators.allocation import allocate
from paytally.operators.joins import join_dimension
from paytally.operators.ordered import build_ordered_groups, row_number
from paytally.operators.rows import union_by_name
from paytally.sources.scratch import materialize

_NORMALISED_ORDER_ID = "lower(trim(entry.order_id))"
_CHECKOUT_KEY = "concat(entry.buyer, ' ', CAST(entry.ordered_at AS DATE))"

# Split-payment matching rules, from the strongest evidence to the weakest. Each defines the key of the pool
# within which funds can be allocated; entries with a null key skip the rule.
POOLING_RULES = {
    "same_id": _NORMALISED_ORDER_ID,
    "same_checkout": _CHECKOUT_KEY,
    "same_buyer": "entry.buyer",
}
# Each defines a grouping key for underpaid orders. Orphan payments match a group only if they sum to its exact shortfall.
BALANCING_RULES = {
    "same_amount": "entry.order_id",
    "checkout_total": _CHECKOUT_KEY,
    "buyer_total": "entry.buyer",
}


def _pair_by_rank(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pair the k-th orphan payment with the k-th open order in each group. Unmatched rows get a null counterpart."""
    ranked = (
        build_ordered_groups(candidates, [*group_keys, "is_stray"], ["order_id"])
        .scan(place=row_number())
        .rows
    )
    return ranked.groupBy(*group_keys, "place").agg(
        F.expr("max(if(is_stray, order_id, NULL)) AS stray_id"),
        F.expr("max(if(is_stray, NULL, order_id)) AS open_id"),
    )


def match_orphan_payments(balances: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per payment total with an unknown order id, matched to an unpaid order of equal value if available.

    Ids that differ only in case or padding are matched first (``same_id``); the rest are matched by ``same_amount``.
    """
    known_orders = (
        orders.select("order_id").distinct().withColumn("is_known", F.lit(True))
    )
    is_orphan = "recon_status = 'missing_items' AND total_paid > 0 AND is_known IS NULL"
    candidates = (
        balances.where("recon_status IN ('missing_items', 'missing_payment')")
        .join(known_orders, "order_id", "left")
        .where(f"{is_orphan} OR recon_status = 'missing_payment' AND order_value > 0")
        .withColumn("cents", money.to_cents("abs(paid_minus_value)"))
        .selectExpr(
            "order_id",
            "cents",
            f"{is_orphan} AS is_stray",
            "lower(trim(order_id)) AS plain_id",
        )
    )
    is_matched = "stray_id IS NOT NULL AND open_id IS NOT NULL"
    pairs_by_id = materialize(_pair_by_rank(candidates, ["cents", "plain_id"]))
    unmatched = pairs_by_id.where(f"NOT ({is_matched})").selectExpr(
        "coalesce(stray_id, open_id) AS order_id",
        "cents",
        "stray_id IS NOT NULL AS is_stray",
    )
    pairs_by_amount = _pair_by_rank(unmatched, ["cents"]).where("stray_id IS NOT NULL")
    return union_by_name(
        pairs.withColumn("amount", money.from_cents("cents")).selectExpr(
            "stray_id",
            "amount",
            "open_id AS matched_order_id",
            f"if({is_matched}, '{rule}', NULL) AS match_rule",
        )
        for rule, pairs in (
            ("same_id", pairs_by_id.where(is_matched)),
            ("same_amount", pairs_by_amount),
        )
    )


def _open_entries(balances: DataFrame, orders_with_buyers: DataFrame) -> DataFrame:
    """Return unexplained surpluses as funds and shortfalls as claims, keyed by a struct that sorts oldest first."""
    known_orders = orders_with_buyers.selectExpr(
        "order_id", "ordered_at", "customer_unique_id AS buyer", "TRUE AS is_known"
    )
    discrepancies = balances.where(
        "recon_status NOT IN ('reconciled', 'voucher_reduced') AND paid_minus_value != 0"
    )
    entry_struct = (
        "struct(ordered_at, order_id, buyer, is_known IS NOT NULL AS is_known)"
    )
    return discrepancies.join(known_orders, "order_id", "left").select(
        F.expr(f"if(paid_minus_value > 0, {entry_struct}, NULL) AS fund"),
        F.expr(f"if(paid_minus_value < 0, {entry_struct}, NULL) AS claim"),
        money.to_cents("abs(paid_minus_value)").alias("cents"),
    )


def _assign_balanced_pools(entries: DataFrame, claim_group_key: str) -> DataFrame:
    """Assign a shared ``pool`` to each normalised orphan order id and one group of claims with the same total."""
    group_key = f"CASE WHEN fund IS NULL THEN {claim_group_key} WHEN NOT fund.is_known THEN {_NORMALISED_ORDER_ID} END"
    keyed_entries = entries.selectExpr(
        "*", f"{group_key} AS order_id", "fund IS NOT NULL AS is_stray"
    )
    totals = (
        keyed_entries.where("order_id IS NOT NULL")
        .groupBy("order_id", "is_stray")
        .agg(F.expr("sum(cents) AS cents"))
    )
    pairs = _pair_by_rank(totals, ["cents"]).dropna()
    pools = pairs.selectExpr(
        "stack(2, stray_id, TRUE, open_id, FALSE) AS (order_id, is_stray)",
        "stray_id AS pool",
    )
    return materialize(join_dimension(keyed_entries, pools, ["order_id", "is_stray"]))


def match_split_payments(
    balances: DataFrame, orders_with_buyers: DataFrame
) -> DataFrame:
    """Return many-to-many transfers from orphan and surplus payments to underpaid orders, linked by ``match_id``.

    Rules run in order, each on the amounts still unmatched. Within a pool, as much as possible is allocated,
    oldest order first. A buyer's surplus only goes to that buyer's orders, and orphan payments go to unrelated
    orders only if the totals match to the cent. Unmatched amounts are returned as ``unexplained`` with a null
    ``match_id``, so each order's rows sum to its payment gap.
    """
    is_transfer = "fund IS NOT NULL AND claim IS NOT NULL"
    unmatched = materialize(_open_entries(balances, orders_with_buyers))
    transfers = []
    for rule, key in (POOLING_RULES | BALANCING_RULES).items():
        entries = unmatched.withColumn("entry", F.coalesce("fund", "claim"))
        pooled = (
            entries.withColumn("pool", F.expr(key))
            if rule in POOLING_RULES
            else _assign_balanced_pools(entries, key)
        )
        pooled = pooled.select("pool", *unmatched.columns)
        allocations = allocate(pooled.where("pool IS NOT NULL"), ["pool"])
        rule_result = materialize(allocations.unionByName(pooled.where("pool IS NULL")))
        transfers.append(
            rule_result.where(is_transfer).withColumn("match_rule", F.lit(rule))
        )
        unmatched = rule_result.where(f"NOT ({is_transfer})").drop("pool")
    results = union_by_name(
        [*transfers, unmatched.withColumn("match_rule", F.lit("unexplained"))]
    )
    return results.withColumn("amount", money.from_cents("cents")).selectExpr(
        "concat(match_rule, ' ', pool) AS match_id",
        "match_rule",
        "fund.order_id AS from_order_id",
        "claim.order_id AS to_order_id",
        "amount",
    )


def stray_payment_matching(spark: SparkSession, root: str) -> DataFrame:
    """Find one-to-one matches between payments with unknown order ids and unpaid orders."""
    return match_orphan_payments(order_balances(spark, root), stg_orders(spark, root))


def split_payment_matching(spark: SparkSession, root: str) -> DataFrame:
    """Find many-to-many matches in which orphan or surplus payments settle underpaid orders."""
    return match_split_payments(order_balances(spark, root), purchases(spark, root))
