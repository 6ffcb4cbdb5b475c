"""Predict a product's category from its weight and dimensions.

The model is Gaussian naive Bayes on log-transformed measurements. It needs only counts and sums, so a single
aggregation trains every cross-validation fold. Missing measurements are omitted from the score.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.learning.evaluation import compare_metric
from paytally.models.dimensions import MEASURE_COLUMNS, UNKNOWN_CATEGORY, dim_products
from paytally.operators.rows import deduplicate_by_key
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table

NUM_FOLDS = 10
MODEL_ROWS_PER_BLOCK = 50_000
_PREDICTION_TYPE = "struct<misfit: double, category: string>"
# Variance prior, weighted as two observations, to prevent overconfidence in rare categories.
_PRIOR_VARIANCE = 0.25
# Fallback for a measurement never observed in a category; gives any value a low likelihood.
_UNKNOWN_VARIANCE = 100
_IS_LABELLED = f"category != '{UNKNOWN_CATEGORY}'"


def build_product_features(products: DataFrame) -> DataFrame:
    """Deduplicate products, log-transform measurements and assign a ``fold``; unlabelled products get their own."""
    deduplicated = deduplicate_by_key(
        products.where("product_id IS NOT NULL"), "product_id"
    )
    fold = f"if({_IS_LABELLED}, int(pmod(xxhash64(product_id), {NUM_FOLDS})), {NUM_FOLDS}) AS fold"
    return deduplicated.selectExpr(
        "product_id",
        "category",
        fold,
        *(f"ln({name}) AS {name}" for name in MEASURE_COLUMNS),
    )


def _out_of_fold_moments(features_df: DataFrame) -> DataFrame:
    """Compute each measurement's out-of-fold count, sum and sum of squares per fold and category."""
    moments = {"products": "count(*)"}
    for name in MEASURE_COLUMNS:
        moments[f"{name}_n"] = f"count({name})"
        moments[f"{name}_sum"] = f"sum({name})"
        moments[f"{name}_squares"] = f"sum({name} * {name})"
    by_fold = features_df.where(_IS_LABELLED).groupBy(
        "category", F.expr("fold AS own_fold")
    )
    exploded = by_fold.agg(
        *(F.expr(f"{moment} AS {name}") for name, moment in moments.items())
    ).selectExpr(
        "*", f"explode(array_remove(sequence(0, {NUM_FOLDS}), own_fold)) AS fold"
    )
    return exploded.groupBy("fold", "category").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in moments)
    )


def fit_categories(features_df: DataFrame) -> DataFrame:
    """Compute the out-of-fold log product count and measurement means and variances per fold and category."""
    select_exprs = ["fold", "category", "ln(products) AS log_size"]
    for name in MEASURE_COLUMNS:
        sum_squared_deviations = f"{name}_squares - {name}_sum * {name}_sum / {name}_n"
        variance = f"({sum_squared_deviations} + 2 * {_PRIOR_VARIANCE}D) / {name}_n"
        select_exprs.append(
            f"if({name}_n > 0, {name}_sum / {name}_n, 0) AS {name}_mean"
        )
        select_exprs.append(
            f"if({name}_n > 0, {variance}, {_UNKNOWN_VARIANCE}) AS {name}_variance"
        )
    return _out_of_fold_moments(features_df).selectExpr(*select_exprs)


def _log_likelihood_weights(params: pd.DataFrame) -> np.ndarray:
    """Build a log-likelihood weight column per category: an intercept, then presence, linear and quadratic weights."""
    means, variances = (
        params[[f"{name}_{stat}" for name in MEASURE_COLUMNS]].to_numpy()
        for stat in ("mean", "variance")
    )
    presence_weights = -(means**2 / variances + np.log(variances)) / 2
    return np.column_stack(
        [params.log_size, presence_weights, means / variances, -0.5 / variances]
    ).T


def _update_best_predictions(predictions: DataFrame, block: pd.DataFrame) -> DataFrame:
    """Update each product's ``best`` prediction if this model block contains a more likely category."""
    by_fold = block.sort_values("category").groupby("fold")
    fold_models = {
        fold: (params.category.to_numpy(), _log_likelihood_weights(params))
        for fold, params in by_fold
    }

    @F.pandas_udf(_PREDICTION_TYPE)
    def predict_category(fold: pd.Series, measures: pd.DataFrame) -> pd.DataFrame:
        values = measures.fillna(0)
        features = np.column_stack(
            [np.ones(len(values)), measures.notna(), values, values**2]
        )
        loss = np.full(len(features), np.inf)
        predicted = np.full(len(features), None)
        for fold_id, (labels, weights) in fold_models.items():
            scores = features[fold == fold_id] @ weights
            loss[fold == fold_id], predicted[fold == fold_id] = (
                -scores.max(axis=1),
                labels[scores.argmax(axis=1)],
            )
        return pd.DataFrame({"misfit": loss, "category": predicted})

    return predictions.withColumn(
        "best", F.least("best", predict_category("fold", F.struct(*MEASURE_COLUMNS)))
    )


def predict_categories(
    features_df: DataFrame, model: DataFrame, block_rows: int = MODEL_ROWS_PER_BLOCK
) -> DataFrame:
    """Return the out-of-fold category prediction for each product.

    The model is sent to tasks as matrices, one block of about ``block_rows`` rows at a time, and each product
    keeps its best prediction so far. This avoids shuffling products or cross joining them with categories.
    """
    num_blocks = model.count() // block_rows + 1
    predictions = features_df.withColumn("best", F.lit(None).cast(_PREDICTION_TYPE))
    for block_index in range(num_blocks):
        block = (
            model.where(f"pmod(xxhash64(category), {num_blocks}) = {block_index}")
            .toArrow()
            .to_pandas()
        )
        predictions = _update_best_predictions(
            materialize(predictions) if block_index else predictions, block
        )
    return predictions.selectExpr(
        "product_id", "category", "best.category AS predicted_category"
    )


def product_category_inference(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Predict a category for every product. Labelled products are scored out of fold, so accuracy is cross-validated.

    The baseline always predicts the most frequent category.
    """
    out = out or new_scratch_path(spark, "categories")
    features_df = build_product_features(dim_products(spark, root))
    model = Table(spark, f"{out}/model").replace(fit_categories(features_df)).read()
    predictions = materialize(predict_categories(features_df, model))
    category_counts = (
        predictions.where(_IS_LABELLED)
        .groupBy("category")
        .agg(
            F.expr("count(*) AS products"),
            F.expr("count_if(predicted_category = category) AS hits"),
        )
    )
    Table(spark, f"{out}/quality").replace(
        compare_metric(
            category_counts,
            "accuracy",
            "sum(hits) / sum(products)",
            "max(products) / sum(products)",
        )
    )
    return predictions
