"""Predict low review scores from review text."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.learning.evaluation import TRAINING_CUTOFF, compare_auc, is_before
from paytally.models.staging import stg_order_reviews
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table
from paytally.sources.versions import current_folder, publishing

NUM_HASH_FEATURES = 2**16


def tokenize(text: str) -> Column:
    """Split text into lowercase word and symbol tokens. Uppercasing first also normalises the German sharp s to ss."""
    return F.expr(
        rf"regexp_extract_all(lower(upper({text})), r'[\p{{L}}\p{{M}}\p{{N}}]+|\p{{So}}', 0)"
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    return hashing_tf.transform(
        reviews.withColumn("words", tokenize("comment_message"))
    )


def score_reviews(
    reviews: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``low_probability`` to staged reviews that have a message, defaulting to 0.5 if there is no model."""
    if model is None:
        return reviews.withColumn("low_probability", F.lit(0.5))
    scored = model.transform(_with_features(reviews))
    return scored.select(
        *reviews.columns, vector_to_array("probability")[1].alias("low_probability")
    )


def load_review_model(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the model saved by ``low_review_model``."""
    return LogisticRegressionModel.load(current_folder(spark, path))


def low_review_model(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    trained_until: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit a logistic regression on review text before the cutoff; predict each other review's chance of scoring 1 or 2.

    The baseline ranks reviews by message length.
    """
    out = out or new_scratch_path(spark, "low-reviews")
    with_text = (
        stg_order_reviews(spark, root).where("comment_message IS NOT NULL").distinct()
    )
    labelled = with_text.withColumn(
        "is_low",
        F.expr("CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score <= 2 END"),
    )
    is_training = (
        F.isnotnull("is_low") & is_before("created_at", trained_until)
    ).alias("is_training")
    reviews = materialize(
        labelled.select(
            "review_id", "order_id", "comment_message", "is_low", is_training
        )
    )
    train_df = reviews.where("is_training").selectExpr(
        "comment_message", "double(is_low) AS label"
    )
    model = None
    if not train_df.isEmpty():
        with publishing(spark, f"{out}/model") as model_dir:
            LogisticRegression(regParam=0.01, maxIter=25, tol=1e-3).fit(
                _with_features(train_df)
            ).save(model_dir)
        # Reload the model to drop its training summary, which would pull the SparkSession into every task.
        model = load_review_model(spark, f"{out}/model")
    scored = score_reviews(reviews.where("NOT is_training"), model)
    metrics = compare_auc(
        scored, "is_low", "low_probability", "length(comment_message)"
    )
    Table(spark, f"{out}/quality").replace(metrics)
    return scored.select("review_id", "order_id", "is_low", "low_probability")
