"""Helpers for starting streaming queries and processing micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paytally.sources.scratch import short_lived_scratch

# These jobs accept arbitrarily late data, so their state is unbounded and must be stored off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_foreach_batch_writer(
    stream_df: DataFrame,
    out: str,
    write_batch: Callable[[DataFrame, int], None],
    stateful: bool = False,
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch can be replayed on restart, so ``write_batch`` must pass the ID to its tables for idempotent writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if stateful:
                # State is committed only if the batch is fully consumed, even when the tables have already applied it.
                batch_df.count()
            with short_lived_scratch(batch_df.sparkSession):
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{out}/checkpoint")


def start(
    spark: SparkSession, writer: DataStreamWriter, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query with the given ``trigger_interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
    missing_conf = {
        name: value
        for name, value in STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
    finally:
        for name in missing_conf:
            spark.conf.unset(name)


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the writers concurrently until all available data is processed."""
    queries = []
    try:
        queries.extend(start(spark, writer) for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
