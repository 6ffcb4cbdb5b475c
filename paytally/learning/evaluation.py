"""Model evaluation metrics and baseline comparisons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.ordered import build_ordered_groups, running_sum

# Models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = "2023-10-01"


def is_before(time_col: str, cutoff: str) -> Column:
    """Check whether a date or timestamp column is before the wall-clock ``cutoff``; nulls evaluate to false."""
    return (
        F.col(time_col).cast("timestamp_ntz") < F.lit(cutoff).cast("timestamp_ntz")
    ).eqNullSafe(True)


def compare_metric(df: DataFrame, metric: str, model: str, baseline: str) -> DataFrame:
    """Build a quality report row from the ``model`` and ``baseline`` SQL aggregate expressions."""
    return df.selectExpr(
        f"'{metric}' AS measure",
        f"double({model}) AS model",
        f"double({baseline}) AS baseline",
    )


def area_under_curve(df: DataFrame, label: str, scores: Mapping[str, str]) -> DataFrame:
    """Compute exact ROC AUC per named score: the probability that a positive outranks a negative; ties count half."""
    stack_args = ", ".join(
        f"'{name}', double({score})" for name, score in scores.items()
    )
    scored = df.selectExpr(
        f"{label} AS label", f"stack({len(scores)}, {stack_args}) AS (scorer, score)"
    )
    counts = scored.groupBy("scorer", "score").agg(
        F.expr("count_if(label) AS positives"),
        F.expr("count_if(NOT label) AS negatives"),
    )
    ranked = (
        build_ordered_groups(counts, ["scorer"], ["score"])
        .scan(negatives_so_far=running_sum("negatives"))
        .rows
    )
    u_stat = "sum(positives * (negatives_so_far - negatives / 2D))"
    return ranked.groupBy("scorer").agg(
        F.expr(f"try_divide({u_stat}, double(sum(positives)) * sum(negatives)) AS area")
    )


def compare_auc(df: DataFrame, label: str, model: str, baseline: str) -> DataFrame:
    """Build a quality report row comparing the ROC AUC of the model and baseline scores."""
    auc_df = area_under_curve(df, label, {"model": model, "baseline": baseline})
    return compare_metric(
        auc_df,
        "area_under_roc",
        *(f"max(if(scorer = '{name}', area, NULL))" for name in ("model", "baseline")),
    )
