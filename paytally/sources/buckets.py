"""Hash bucketing by order id, so that a few orders can be read without a full scan.

Files are sorted by bucket, which lets Parquet statistics and dictionary filters skip unrelated row groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 2**16


def with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64("order_id"), F.lit(NUM_BUCKETS)).cast("int")
    )


def apply_write_layout(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by ``partition_by`` if given; otherwise range-partition and sort by the bucket column, if present."""
    if partition_by:
        # Rebalancing writes few files per partition while still splitting large partitions across tasks.
        return df.hint("rebalance", partition_by)
    if BUCKET_COLUMN not in df.columns:
        return df
    # The row hash acts as a salt, so a bucket with a hot order id can span several tasks.
    return df.repartitionByRange(
        BUCKET_COLUMN, F.xxhash64(*df.columns)
    ).sortWithinPartitions(BUCKET_COLUMN)


def build_bucket_filter(batch: DataFrame) -> Column:
    """Build a filter for the buckets of the batch's orders. Collects at most ``NUM_BUCKETS`` ids to the driver."""
    bucket_ids = sorted(
        bucket_id
        for (bucket_id,) in with_bucket(batch)
        .select(BUCKET_COLUMN)
        .distinct()
        .collect()
    )
    if len(bucket_ids) > NUM_BUCKETS // 4:
        # With this many buckets, the filter would skip almost no row groups.
        return F.lit(True)
    return (
        F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})")
        if bucket_ids
        else F.lit(False)
    )
