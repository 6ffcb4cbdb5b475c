"""Linear models trained with MLlib, persisted as tables and scored with column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.rows import create_report_df
from paytally.sources.tables import Table

_INTERCEPT = "1"


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps each term, a SQL feature expression, to its weight. Null terms are treated as 0."""

    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        terms: Sequence[str],
        label: str,
    ) -> "LinearModel":
        """Fit the estimator to predict ``label`` from ``terms``. Empty input gives a model that always scores 0."""
        if df.isEmpty():
            return cls({_INTERCEPT: 0.0})
        features = array_to_vector(
            F.expr(f"array({', '.join(map(_to_double_or_zero, terms))})")
        )
        model = estimator.fit(
            df.select(features.alias("features"), F.expr(f"double({label}) AS label"))
        )
        # Single-class training data gives an infinite intercept; clamp it to a finite value that still saturates.
        intercept = min(max(model.intercept, -1e300), 1e300)
        return cls(
            {_INTERCEPT: intercept}
            | dict(zip(terms, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(dict(Table(spark, path).read().collect()))

    def store(self, spark: SparkSession, path: str) -> None:
        Table(spark, path).replace(
            create_report_df(spark, self.weights.items(), "term string, weight double")
        )

    def score(self) -> Column:
        """Return the weighted sum of the terms as a column expression."""
        return F.expr(
            " + ".join(
                f"{weight!r}D * {_to_double_or_zero(term)}"
                for term, weight in self.weights.items()
            )
        )


def _to_double_or_zero(term: str) -> str:
    return f"coalesce(double({term}), 0D)"
