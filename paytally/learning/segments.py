"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money, wall_clock
from paytally.models.dimensions import purchases
from paytally.models.staging import stg_order_payments
from paytally.operators.rows import create_report_df
from paytally.sources.scratch import materialize, new_scratch_path
from paytally.sources.tables import Table

RFM_FEATURES = ("recency_days", "order_count", "total_paid")


def build_rfm_features(orders_with_buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``RFM_FEATURES`` per buyer from dated, paid orders. Recency is relative to the latest one overall."""
    paid = (
        payments.groupBy("order_id")
        .agg(money.rounded_sum("payment_value").alias("paid"))
        .where("paid > 0")
    )
    orders = orders_with_buyers.dropna(
        subset=["customer_unique_id", "ordered_at"]
    ).join(paid, "order_id")
    buyers = materialize(
        orders.groupBy("customer_unique_id").agg(
            F.unix_date(wall_clock.day("max(ordered_at)")).alias("last_day"),
            F.expr("count(*) AS order_count"),
            money.total("paid").alias("total_paid"),
        )
    )
    max_day = buyers.selectExpr("coalesce(max(last_day), 0)").first()[0]
    return buyers.selectExpr(
        "customer_unique_id",
        f"{max_day} - last_day AS recency_days",
        "order_count",
        "total_paid",
    )


@dataclass(frozen=True)
class Segments:
    """A k-means model: each log feature's mean and standard deviation, and the centroids in standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, buyers: DataFrame, count: int, seed: int) -> "Segments":
        """Fit k-means and number the segments in ascending order of spend."""
        means = ", ".join(f"coalesce(avg(log1p({name})), 0)" for name in RFM_FEATURES)
        stddevs = ", ".join(
            f"if(min({name}) < max({name}), stddev_pop(log1p({name})), 1)"
            for name in RFM_FEATURES
        )
        buyer_count, *scaling = buyers.selectExpr(
            "count(*)", f"array({means})", f"array({stddevs})"
        ).first()
        initial = cls(*scaling, [[0.0] * len(RFM_FEATURES)])
        if buyer_count == 0:
            return initial
        points = buyers.select(
            array_to_vector(
                F.expr(f"array({', '.join(initial._coordinates())})")
            ).alias("features")
        )
        centres = (
            KMeans(k=count, seed=seed, maxIter=100, tol=0.01)
            .fit(points)
            .clusterCenters()
        )
        return cls(
            *scaling,
            sorted(
                (centre.tolist() for centre in centres), key=lambda centre: centre[::-1]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        rows = sorted(Table(spark, path).read().collect())
        return cls(rows[0].means, rows[0].deviations, [row.centre for row in rows])

    def store(self, spark: SparkSession, path: str) -> None:
        rows = [
            (segment_id, centre, self.means, self.deviations)
            for segment_id, centre in enumerate(self.centres)
        ]
        schema = "segment int, centre array<double>, means array<double>, deviations array<double>"
        Table(spark, path).replace(create_report_df(spark, rows, schema))

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid, to the buyer features."""
        distances = [
            " + ".join(
                f"pow(_point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        ]
        scaled = buyers.selectExpr(
            "*", f"array({', '.join(self._coordinates())}) AS _point"
        )
        with_distances = scaled.selectExpr(
            *buyers.columns, f"array({', '.join(distances)}) AS _distances"
        )
        return with_distances.selectExpr(
            *buyers.columns,
            "int(array_position(_distances, array_min(_distances)) - 1) AS segment",
        )

    def _coordinates(self) -> list[str]:
        scaling = zip(RFM_FEATURES, self.means, self.deviations)
        return [
            f"(log1p({name}) - {mean!r}D) / {stddev!r}D"
            for name, mean, stddev in scaling
        ]


def buyer_segments(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    count: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return every paying buyer with their RFM features and segment."""
    buyers = build_rfm_features(purchases(spark, root), stg_order_payments(spark, root))
    model = Segments.fit(buyers, count, seed)
    model.store(spark, f"{out or new_scratch_path(spark, 'segments')}/model")
    return model.assign(buyers)
