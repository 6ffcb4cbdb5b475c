"""Order sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession

from paytally.models.reconciliation import order_balances
from paytally.operators.sampling import sample_per_stratum


def stratified_audit_sample(
    spark: SparkSession, root: str, per_status: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a reproducible stratified sample with an equal quota per status and weights for extrapolating findings."""
    orders = order_balances(spark, root).select(
        "order_id", "recon_status", "paid_minus_value"
    )
    return sample_per_stratum(orders, "recon_status", "order_id", per_status, seed)
