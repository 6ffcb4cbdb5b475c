"""Estimate freight per line item, to audit freight charges and impute missing values."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.learning.evaluation import TRAINING_CUTOFF, compare_metric, is_before
from paytally.learning.linear import LinearModel
from paytally.models.facts import with_parties
from paytally.models.staging import read_staged
from paytally.operators.joins import join_dimension
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table

_LINE_COLUMNS = ("order_id", "item_number", "product_id", "freight")

# Each feature has a missing-value indicator, whose weight acts as a learned imputation.
FEATURE_EXPRS = (
    "weight_g",
    "weight_g IS NULL",
    "volume_cm3",
    "volume_cm3 IS NULL",
    "within_state",
    "within_state IS NULL",
)


def build_shipment_features(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return one row per staged line item, with its order date and the ``FEATURE_EXPRS`` inputs."""
    product_sizes = products.groupBy("product_id").agg(
        F.expr("max(weight_g) AS weight_g"),
        F.expr("max(length_cm * height_cm * width_cm) AS volume_cm3"),
    )
    shipments = with_parties(
        join_dimension(items, product_sizes, "product_id"), orders, customers, sellers
    )
    within_state = F.expr("customer_state = seller_state AS within_state")
    return shipments.select(
        *_LINE_COLUMNS, "order_date", "weight_g", "volume_cm3", within_state
    )


def estimate_freight(shipments: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``expected_freight``, which is never null or negative, to the shipment features."""
    return shipments.withColumn(
        "expected_freight", F.greatest(model.score(), F.lit(0.0))
    )


def _evaluate_model(train_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare the model's RMSE with a least-squares baseline that uses only weight."""
    slope, intercept = train_df.selectExpr(
        "regr_slope(freight, weight_g)", "regr_intercept(freight, weight_g)"
    ).first()
    baseline = F.col("weight_g") * slope + intercept
    eval_df = predictions.where("weight_g IS NOT NULL AND freight >= 0").withColumn(
        "by_weight", baseline
    )
    rmse_exprs = (
        f"sqrt(avg(pow({column} - freight, 2)))"
        for column in ("expected_freight", "by_weight")
    )
    return compare_metric(eval_df, "root_mean_squared_error", *rmse_exprs)


def freight_estimate_model(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trained_until: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit a linear regression on items with valid freight before ``trained_until``; predict freight for the rest."""
    out = out or new_scratch_path(spark, "freight")
    sources = (
        read_staged(spark, root, name)
        for name in ("order_items", "products", "orders", "customers", "sellers")
    )
    is_training = is_before("order_date", trained_until) & F.expr(
        "(freight >= 0) IS TRUE"
    )
    shipments = materialize(
        build_shipment_features(*sources).withColumn("is_training", is_training)
    )
    train_df = shipments.where("is_training")
    model = LinearModel.fit(
        LinearRegression(solver="normal"), train_df, FEATURE_EXPRS, "freight"
    )
    model.store(spark, f"{out}/model")
    predictions = estimate_freight(shipments.where("NOT is_training"), model)
    Table(spark, f"{out}/quality").replace(_evaluate_model(train_df, predictions))
    return predictions.select(*_LINE_COLUMNS, "expected_freight")
