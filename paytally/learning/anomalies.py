"""Payment anomaly detection using histogram-based outlier scores (HBOS).

Each feature is binned into a histogram. The rarer an order's bin is relative to the most frequent bin, the more
that feature adds to the score. The method is unsupervised, runs in linear time and attributes each score to
individual features. See Goldstein and Dengel, "Histogram-based Outlier Score" (2012).
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.dimensions import purchases
from paytally.models.reconciliation import RECONCILED, compute_order_balances
from paytally.models.rollups import PAYMENT_TYPES
from paytally.models.staging import stg_order_items, stg_order_payments
from paytally.operators.joins import join_dimension
from paytally.operators.ordered import with_global_rank
from paytally.sources.scratch import materialize

# Bin ids are integers clamped to this magnitude to limit histogram size.
_MAX_BIN = 100

# Binning expression per feature. Amounts and long installment plans use log2 bins; null features score 0.
FEATURES = {
    "amount_paid": "sign(total_paid) * log2(1 + abs(total_paid))",
    "gap_to_value": f"if({RECONCILED}, 0, sign(paid_minus_value) * ceil(log2(1 + 100 * abs(relative_gap))))",
    "number_of_payments": "log2(payment_row_count)",
    "installments": "if(installments > 32, 27 + log2(installments), installments)",
    "mix_of_methods": "methods",
    "unsound_payment_value": "int(has_unsound_payment)",
    "payment_numbering": "sign(coalesce(last_payment_number, 0) - payment_row_count)",
    "amount_for_this_buyer": "round(log2(try_divide(total_paid * (buyer_orders - 1), buyer_paid - total_paid)))",
}


def _bin_expr(expr: str) -> str:
    return f"if(({expr}) IS NULL, NULL, int(least(greatest(floor({expr}), -{_MAX_BIN}), {_MAX_BIN})))"


def build_payment_features(
    items: DataFrame, payments: DataFrame, orders_with_buyers: DataFrame
) -> DataFrame:
    """Return one row per non-null order id, with its status, amounts and binned features."""
    method_index = F.coalesce(
        F.array_position(F.lit(list(PAYMENT_TYPES)), F.col("payment_type")), F.lit(0)
    )
    balances = compute_order_balances(
        items,
        payments.withColumn("method_number", method_index.cast("int")),
        F.expr("max(installments) AS installments"),
        F.expr("bit_or(shiftleft(1, method_number)) AS methods"),
        F.expr(
            "bool_or(if(is_item, NULL, (payment_value > 0) IS NOT TRUE)) AS has_unsound_payment"
        ),
        F.expr("max(payment_number) AS last_payment_number"),
    )
    buyers = orders_with_buyers.select("order_id", "customer_unique_id")
    relative_gap = F.expr(
        "try_divide(paid_minus_value, coalesce(order_value, total_paid))"
    )
    orders = materialize(balances.join(buyers, "order_id", "left")).withColumn(
        "relative_gap", relative_gap
    )
    spending = orders.groupBy("customer_unique_id").agg(
        F.expr("count(total_paid) AS buyer_orders"),
        money.total("total_paid").alias("buyer_paid"),
    )
    bin_exprs = (
        f"{_bin_expr(expr)} AS {feature}" for feature, expr in FEATURES.items()
    )
    with_spending = join_dimension(
        orders, spending.where("buyer_orders > 1"), "customer_unique_id"
    )
    return with_spending.selectExpr(
        "order_id", "recon_status", "total_paid", "paid_minus_value", *bin_exprs
    )


def _histograms(features_df: DataFrame) -> dict[str, dict[int, int]]:
    """Count the orders in each bin of each feature."""
    counts = (
        features_df.unpivot([], list(FEATURES), "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
        .count()
    )
    histograms = {feature: {} for feature in FEATURES}
    for feature, bin_id, count in sorted(counts.collect()):
        histograms[feature][bin_id] = count
    return histograms


def _rarity_score_expr(feature: str, histogram: dict[int, int]) -> str:
    """Build SQL for a feature's rarity score: the log ratio of the largest bin count to the order's bin count."""
    max_count = max(histogram.values(), default=1)
    cases = (
        f"WHEN {feature} = {bin_id} THEN {math.log(max_count / count)!r}D"
        for bin_id, count in histogram.items()
    )
    return f"CASE WHEN {feature} IS NULL THEN 0D {' '.join(cases)} END"


def rank_anomalies(features_df: DataFrame) -> DataFrame:
    """Replace the binned features with ``anomaly_score``, ``main_reason`` and ``anomaly_rank``; ties share a rank."""
    features_df = materialize(features_df)
    base_cols = [column for column in features_df.columns if column not in FEATURES]
    rarity_exprs = (
        f"{_rarity_score_expr(name, hist)} AS {name}"
        for name, hist in _histograms(features_df).items()
    )
    reasons = ", ".join(
        f"named_struct('surprise', {name}, 'trait', '{name}')" for name in FEATURES
    )
    score = " + ".join(FEATURES)
    scored = features_df.selectExpr(*base_cols, *rarity_exprs).selectExpr(
        *base_cols,
        f"{score} AS anomaly_score",
        f"if({score} > 0, greatest({reasons}).trait, NULL) AS main_reason",
    )
    return with_global_rank(scored, "-anomaly_score", "anomaly_rank")


def payment_anomaly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rank all orders, including reconciled ones, by payment anomaly score."""
    items = stg_order_items(spark, root)
    payments = stg_order_payments(spark, root)
    return rank_anomalies(
        build_payment_features(items, payments, purchases(spark, root))
    )
