"""Predict which orders will fail to reconcile, before their paid amounts are known."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.learning.evaluation import (
    TRAINING_CUTOFF,
    compare_metric,
    compare_auc,
    is_before,
)
from paytally.learning.linear import LinearModel
from paytally.models.dimensions import purchases
from paytally.models.reconciliation import FLAGGED, compute_order_balances
from paytally.models.staging import stg_order_items, stg_order_payments
from paytally.operators.joins import join_dimension
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table

# Features available before payment is received. None reads a payment value, which would leak the label.
FEATURE_EXPRS = (
    "least(greatest(installments, 1), 24)",
    "installments >= 3",
    "ln(item_count)",
    "log1p(greatest(order_value, 0))",
    "unsound_lines > 0",
    "item_count != last_item_number",
    "vouchers > 0 AND other_payments > 0",
    "vouchers > 1",
    "other_payments > 1",
    "buyer_breaks / (buyer_orders + 5)",
    "buyer_orders / (buyer_orders + 5)",
)


def build_order_features(
    items: DataFrame,
    payments: DataFrame,
    orders_with_buyers: DataFrame,
    trained_until: str,
) -> DataFrame:
    """Return the ``is_break`` label and ``FEATURE_EXPRS`` inputs for each dated order with item and payment totals.

    To avoid target leakage, buyer history counts only training orders and excludes the current order.
    """
    balances = compute_order_balances(
        items,
        payments,
        F.expr(
            "count_if(is_item AND (price >= 0 AND freight >= 0) IS NOT TRUE) AS unsound_lines"
        ),
        F.expr("max(item_number) AS last_item_number"),
        F.expr("coalesce(max(installments), 0) AS installments"),
        F.expr("count_if(payment_type = 'voucher') AS vouchers"),
    )
    labelled = balances.where(
        "total_paid IS NOT NULL AND order_value IS NOT NULL"
    ).selectExpr(
        "* EXCEPT (total_paid, paid_minus_value, recon_status, payment_row_count, used_voucher)",
        "payment_row_count - vouchers AS other_payments",
        f"{FLAGGED} AS is_break",
    )
    is_training = is_before("ordered_at", trained_until).alias("is_training")
    dated = orders_with_buyers.where("ordered_at IS NOT NULL").select(
        "order_id", "customer_unique_id", is_training
    )
    orders = materialize(labelled.join(dated, "order_id"))
    history = (
        orders.where("is_training")
        .groupBy("customer_unique_id")
        .agg(
            F.expr("count(*) AS buyer_orders"),
            F.expr("count_if(is_break) AS buyer_breaks"),
        )
    )
    leave_one_out = {
        "buyer_orders": F.expr("buyer_orders - int(is_training)"),
        "buyer_breaks": F.expr("buyer_breaks - int(is_training AND is_break)"),
    }
    return (
        join_dimension(orders, history, "customer_unique_id")
        .withColumns(leave_one_out)
        .drop("customer_unique_id")
    )


def score_orders(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted ``break_probability`` to the order features."""
    return features_df.withColumn("break_probability", 1 / (1 + F.exp(-model.score())))


def _evaluate_model(scored: DataFrame) -> DataFrame:
    """Compute holdout AUC and MSE, with installment count and the training break rate as their respective baselines."""
    train_rate = "avg(if(is_training, int(is_break), NULL))"
    holdout_rate = "avg(if(is_training, NULL, int(is_break)))"
    mse = compare_metric(
        scored,
        "mean_squared_error",
        "avg(if(is_training, NULL, pow(break_probability - int(is_break), 2)))",
        f"{holdout_rate} * pow(1 - {train_rate}, 2) + (1 - {holdout_rate}) * pow({train_rate}, 2)",
    )
    auc = compare_auc(
        scored.where("NOT is_training"), "is_break", "break_probability", "installments"
    )
    return auc.union(mse)


def break_risk_model(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trained_until: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit a logistic regression on orders before ``trained_until`` and return break probabilities for the rest."""
    out = out or new_scratch_path(spark, "break-risk")
    items = stg_order_items(spark, root)
    payments = stg_order_payments(spark, root)
    orders = materialize(
        build_order_features(items, payments, purchases(spark, root), trained_until)
    )
    estimator = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4)
    model = LinearModel.fit(
        estimator, orders.where("is_training"), FEATURE_EXPRS, "is_break"
    )
    model.store(spark, f"{out}/model")
    scored = score_orders(orders, model)
    Table(spark, f"{out}/quality").replace(_evaluate_model(scored))
    return scored.where("NOT is_training").select(
        "order_id", "is_break", "break_probability"
    )
