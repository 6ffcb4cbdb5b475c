"""Financial close reports: trial balance, tolerance sensitivity, and break roll-forward and durations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.reconciliation import (
    ABSENT,
    FLAGGED,
    compute_order_balances,
    order_balances,
)
from paytally.models.replay import order_balance_history, recon_status_history
from paytally.models.staging import stg_order_items, stg_order_payments, stg_orders
from paytally.operators.ordered import exact_median, build_ordered_groups, lag
from paytally.operators.rows import union_by_name
from paytally.sources.scratch import reusable

CANDIDATE_TOLERANCES = (0.0, 0.01, 0.02, 0.05, 0.10, 1.00, 5.00, 10.00)

_IS_BREAK = f"{FLAGGED} AND recon_status != '{ABSENT}'"

# Maps each reconciliation status to the account that the order's gap is posted to.
GAP_ACCOUNTS = {
    "reconciled": "rounding",
    "missing_items": "unapplied_cash",
    "missing_payment": "receivables",
    "overpaid_or_interest": "interest_and_overpayments",
    "underpaid": "receivables",
    "voucher_reduced": "discounts",
}


def post_journal(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate double-entry postings by order month and account. Debits equal credits in every month.

    Each order debits cash and vouchers, credits sales and freight, and posts its gap to one of the
    ``GAP_ACCOUNTS``. The month comes from the earliest order row and is null for unknown orders.
    As in the mart, payments with a null order id are grouped into one unknown order and items with a null
    order id into another, so cash and vouchers sum to the total paid.
    """
    balances = compute_order_balances(
        items.withColumn(
            "order_id", F.expr("struct(order_id AS id, FALSE AS is_unassigned_payment)")
        ),
        payments.withColumn(
            "order_id",
            F.expr("struct(order_id AS id, order_id IS NULL AS is_unassigned_payment)"),
        ),
        money.total("payment_value", where="payment_type = 'voucher'").alias(
            "redeemed"
        ),
        money.total("freight", where="price IS NOT NULL").alias("carriage"),
    ).withColumn("order_id", F.col("order_id.id"))
    order_months = orders.groupBy("order_id").agg(
        wall_clock.month("min(ordered_at)").alias("order_month")
    )
    gap_account_cases = " ".join(
        f"WHEN '{status}' THEN '{account}'" for status, account in GAP_ACCOUNTS.items()
    )
    postings = balances.join(order_months, "order_id", "left").selectExpr(
        "order_month",
        f"""stack(
            5,
            'cash', total_paid - redeemed,
            'vouchers', redeemed,
            'sales', carriage - order_value,
            'freight', -carriage,
            CASE recon_status {gap_account_cases} END, -paid_minus_value
        ) AS (account, amount)""",
    )
    return (
        postings.where(money.to_cents("amount") != 0)
        .groupBy("order_month", "account")
        .agg(
            F.expr("count(*) AS order_count"),
            money.total("amount", where="amount > 0").alias("debit"),
            money.total("-amount", where="amount < 0").alias("credit"),
        )
    )


def compare_tolerances(
    balances: DataFrame, tolerances: Sequence[float] = CANDIDATE_TOLERANCES
) -> DataFrame:
    """Compute the reconciled order count and the amounts written off or retained for each tolerance.

    Only orders with both a paid total and an order value are included. They are pre-aggregated by gap,
    so adding a tolerance does not require another pass over the orders.
    """
    comparable_balances = balances.where(
        "total_paid IS NOT NULL AND order_value IS NOT NULL"
    )
    gap_totals = comparable_balances.groupBy(
        F.col("paid_minus_value").alias("gap"), "used_voucher"
    ).agg(
        F.expr("count(*) AS orders"),
        money.total("abs(paid_minus_value)").alias("amount"),
    )
    tolerance_col = F.explode(
        F.lit(sorted({float(tolerance) for tolerance in tolerances}))
    )
    within_tolerance = "abs(gap) <= tolerance"
    return (
        gap_totals.withColumn("tolerance", tolerance_col)
        .groupBy("tolerance")
        .agg(
            F.expr(f"sum(if({within_tolerance}, orders, 0)) AS reconciled_count"),
            F.expr(
                f"sum(if({within_tolerance}, orders, 0)) / sum(orders) AS reconciled_share"
            ),
            F.expr(
                "sum(if(gap < -tolerance AND NOT used_voucher, orders, 0)) AS underpaid_count"
            ),
            money.total("amount", where=f"{within_tolerance} AND gap < 0").alias(
                "shortfall_written_off"
            ),
            money.total("amount", where=f"{within_tolerance} AND gap > 0").alias(
                "surplus_kept"
            ),
        )
    )


def roll_forward_breaks(
    landed_balances: DataFrame, balance_history: DataFrame
) -> DataFrame:
    """Compute opening, raised, resolved and closing break counts for each day with payment updates."""
    state = {
        "is_open": F.expr(_IS_BREAK),
        "open_cents": money.to_cents(f"if({_IS_BREAK}, abs(paid_minus_value), 0)"),
    }
    initial_totals = landed_balances.withColumns(state).agg(
        F.expr("count_if(is_open) AS raised_count"),
        F.expr("0L AS resolved_count"),
        F.expr("sum(open_cents) AS added_cents"),
    )
    states = balance_history.withColumns(state).select("order_id", "changed_at", *state)
    lagged = build_ordered_groups(states, ["order_id"], ["changed_at"]).scan(
        before=lag("struct(is_open, open_cents)")
    )
    daily = (
        lagged.rows.where("changed_at IS NOT NULL")
        .groupBy(wall_clock.day("changed_at").alias("change_date"))
        .agg(
            F.expr("count_if(is_open AND NOT before.is_open) AS raised_count"),
            F.expr("count_if(before.is_open AND NOT is_open) AS resolved_count"),
            F.expr("sum(open_cents - before.open_cents) AS added_cents"),
        )
    )
    # The unpartitioned window sees only one row per day. The initial totals have a null date, so they sort first.
    running_window = "OVER (ORDER BY change_date)"
    closing_count = f"sum(raised_count - resolved_count) {running_window}"
    roll_forward = union_by_name([daily, initial_totals]).select(
        "change_date",
        F.expr(f"{closing_count} - raised_count + resolved_count AS opening_count"),
        "raised_count",
        "resolved_count",
        F.expr(f"{closing_count} AS closing_count"),
        money.from_cents(f"sum(added_cents) {running_window}").alias("closing_gap"),
    )
    return roll_forward.where("change_date IS NOT NULL")


def compute_time_in_status(status_history: DataFrame) -> DataFrame:
    """Compute entry and exit counts and the median and maximum duration for each break status.

    Only breaks caused by a payment update are included; those in the landed data have no known start time.
    """
    break_periods = status_history.where(f"{_IS_BREAK} AND valid_from IS NOT NULL")
    hours = wall_clock.seconds_between("valid_from", "valid_to") / 3600
    durations = reusable(break_periods.select("recon_status", hours.alias("hours")))
    stats = durations.groupBy("recon_status").agg(
        F.expr("count(*) AS entered_count"),
        F.expr("count(hours) AS left_count"),
        F.expr("max(hours) AS longest_hours"),
    )
    return stats.join(
        exact_median(durations.dropna(), ["recon_status"], "hours", "median_hours"),
        "recon_status",
        "left",
    )


def monthly_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Report monthly sales, payments and gaps as balanced debits and credits for the general ledger."""
    return post_journal(
        stg_order_items(spark, root),
        stg_order_payments(spark, root),
        stg_orders(spark, root),
    )


def tolerance_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Report how each candidate tolerance would affect the investigation queue and write-offs."""
    return compare_tolerances(order_balances(spark, root))


def break_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """Report the daily change in open breaks as payments are corrected."""
    return roll_forward_breaks(
        order_balances(spark, root), order_balance_history(spark, root)
    )


def break_durations(spark: SparkSession, root: str) -> DataFrame:
    """Report how long new breaks stay open, to help decide when to escalate them for investigation."""
    return compute_time_in_status(recon_status_history(spark, root))
