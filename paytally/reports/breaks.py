"""Reports on reconciliation breaks by count, amount, age and location.

The unpartitioned windows in this module run over rows aggregated by status or calendar day, never over orders.
If ``mart``, the path of a stored mart, is passed to a query, it is read instead of the sources.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import dim_customers, purchases
from paytally.models.reconciliation import FLAGGED, read_or_build_mart, order_balances
from paytally.operators.rows import top_n_per_group

PERCENTILES = (25, 50, 75, 90, 99)


def summarize_by_status(mart: DataFrame) -> DataFrame:
    """Return the order count, share of all orders and net gap for each reconciliation status."""
    status_totals = mart.groupBy("recon_status").agg(
        F.expr("count(*) AS order_count"),
        money.total("paid_minus_value").alias("net_gap"),
    )
    return status_totals.selectExpr(
        "recon_status",
        "order_count",
        "order_count / sum(order_count) OVER () AS order_share",
        "net_gap",
    )


def _compute_daily_metrics(mart: DataFrame) -> DataFrame:
    """Compute metrics for each ``day`` from the first order to the last, zero-filling days without orders."""
    active_days = (
        mart.where("ordered_at IS NOT NULL")
        .groupBy(F.unix_date(wall_clock.day("ordered_at")).alias("busy_day"))
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(f"count_if({FLAGGED}) AS flagged_count"),
            money.total("abs(paid_minus_value)", where=FLAGGED).alias("flagged_gap"),
            F.sum(money.to_cents("paid_minus_value")).alias("net_cents"),
        )
    )
    metrics = active_days.columns[1:]
    return (
        active_days.selectExpr(
            "*",
            "coalesce(lead(busy_day) OVER (ORDER BY busy_day) - 1, busy_day) AS quiet_until",
        )
        .selectExpr("*", "explode(sequence(busy_day, quiet_until)) AS day")
        .selectExpr(
            "day",
            *(f"if(day = busy_day, {metric}, 0) AS {metric}" for metric in metrics),
        )
    )


def compute_daily_trend(
    mart: DataFrame, lookback_days: int = 28, min_flagged: int = 5
) -> DataFrame:
    """Return one row per calendar day with break metrics and the running net gap.

    A day is a spike if it has at least ``min_flagged`` breaks and more than twice the break rate of the
    preceding ``lookback_days`` days.
    """
    lookback_window = f"OVER (ORDER BY day ROWS BETWEEN {int(lookback_days)} PRECEDING AND 1 PRECEDING)"
    with_baseline = _compute_daily_metrics(mart).selectExpr(
        "*",
        "sum(net_cents) OVER (ORDER BY day) AS running_cents",
        f"sum(flagged_count) {lookback_window} AS prior_flagged",
        f"sum(order_count) {lookback_window} AS prior_orders",
    )
    exceeds_spike_rate = "CAST(flagged_count AS DECIMAL(18)) * prior_orders > CAST(2 * prior_flagged AS DECIMAL(18)) * order_count"
    return with_baseline.select(
        F.expr("date_from_unix_date(day) AS order_date"),
        "order_count",
        "flagged_count",
        "flagged_gap",
        money.from_cents("running_cents").alias("running_net_gap"),
        F.expr("try_divide(prior_flagged, prior_orders) AS prior_rate"),
        F.expr(
            f"(flagged_count >= {int(min_flagged)} AND {exceeds_spike_rate}) IS TRUE AS is_spike"
        ),
    )


def age_breaks(mart: DataFrame) -> DataFrame:
    """Aggregate flagged orders by status and age bucket, as of the mart's latest order date."""
    daily_totals = mart.groupBy(
        "recon_status", wall_clock.day("ordered_at").alias("day")
    ).agg(
        F.expr("count(*) AS order_count"),
        money.total("abs(paid_minus_value)").alias("abs_gap"),
        F.expr("min(ordered_at) AS ordered_at"),
    )
    aged_breaks = daily_totals.selectExpr(
        "*", "datediff(max(day) OVER (), day) AS age"
    ).where(FLAGGED)
    bucket_sql = """CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 90 THEN '31-90'
        WHEN age <= 365 THEN '91-365'
        ELSE 'over_365'
    END AS age_bucket"""
    return aged_breaks.groupBy("recon_status", F.expr(bucket_sql)).agg(
        F.expr("sum(order_count) AS order_count"),
        money.total("abs_gap").alias("abs_gap"),
        F.expr("min(ordered_at) AS oldest_ordered_at"),
    )


def find_largest_breaks(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest breaks per month and status, with their share of the group's total absolute gap."""
    group_keys = ["order_month", "recon_status"]
    flagged = mart.where(f"{FLAGGED} AND order_month IS NOT NULL")
    breaks = flagged.select(*group_keys, "order_id", "paid_minus_value").distinct()
    top_breaks = top_n_per_group(
        breaks,
        group_keys,
        [F.expr("-abs(paid_minus_value)"), "order_id"],
        top_n,
        "gap_rank",
    )
    totals = breaks.groupBy(*group_keys).agg(
        money.total("abs(paid_minus_value)").alias("group_gap")
    )
    return top_breaks.join(totals, group_keys).selectExpr(
        *group_keys,
        "gap_rank",
        "order_id",
        "paid_minus_value",
        "try_divide(abs(paid_minus_value), group_gap) AS gap_share",
    )


def compute_gap_quantiles(
    mart: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the absolute gap per status, with a relative rank error of at most 1/10,000."""
    estimates = F.percentile_approx(
        F.abs("paid_minus_value"),
        [percentile / 100 for percentile in percentiles],
        10_000,
    )
    status_quantiles = mart.groupBy("recon_status").agg(
        F.expr("count(*) AS order_count"), estimates.alias("estimates")
    )
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "gap_estimate")
    return status_quantiles.select("*", exploded).select(
        "recon_status", "percentile", "order_count", "gap_estimate"
    )


def roll_up_breaks_by_location(
    balances: DataFrame, orders_with_buyers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up reconciliation metrics by buyer city, state and grand total, ignoring case and surrounding spaces."""
    buyer_totals = (
        balances.join(
            orders_with_buyers.select("order_id", "customer_unique_id"),
            "order_id",
            "left",
        )
        .groupBy("customer_unique_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr(f"count_if({FLAGGED}) AS flagged_count"),
            money.total("abs(paid_minus_value)", where=FLAGGED).alias("flagged_gap"),
        )
    )
    locations = customers.selectExpr(
        "customer_unique_id", "upper(trim(state)) AS state", "lower(trim(city)) AS city"
    )
    location_totals = (
        buyer_totals.join(locations, "customer_unique_id", "left")
        .rollup("state", "city")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS geo_level"
            ),
            F.expr("sum(order_count) AS order_count"),
            F.expr("count(customer_unique_id) AS buyer_count"),
            F.expr("sum(flagged_count) AS flagged_count"),
            money.total("flagged_gap").alias("flagged_gap"),
        )
    )
    return location_totals.selectExpr("geo_level", "* EXCEPT (geo_level)")


def status_triage(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    """Return the top-level summary: order count and net gap for each reconciliation status."""
    return summarize_by_status(read_or_build_mart(spark, root, mart))


def daily_gap_trend(
    spark: SparkSession, root: str, mart: str | None = None
) -> DataFrame:
    """Report daily breaks, flagging days whose break rate spikes relative to the previous four weeks."""
    return compute_daily_trend(read_or_build_mart(spark, root, mart))


def break_aging(spark: SparkSession, root: str, mart: str | None = None) -> DataFrame:
    """Report open breaks by status and age bucket."""
    return age_breaks(read_or_build_mart(spark, root, mart))


def largest_breaks_per_month(
    spark: SparkSession, root: str, mart: str | None = None
) -> DataFrame:
    """List the ten largest breaks per month and status for month-end review."""
    return find_largest_breaks(read_or_build_mart(spark, root, mart))


def approx_gap_quantiles(
    spark: SparkSession, root: str, mart: str | None = None
) -> DataFrame:
    """Estimate gap percentiles to help set tolerances and write-off limits."""
    return compute_gap_quantiles(read_or_build_mart(spark, root, mart))


def location_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Report breaks by the buyer's city and state."""
    return roll_up_breaks_by_location(
        order_balances(spark, root), purchases(spark, root), dim_customers(spark, root)
    )
