"""Streaming file ingestion and payment validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions import money
from paytally.models.rollups import PAYMENT_TYPES
from paytally.operators.joins import join_dimension, semi_join
from paytally.operators.rows import union_by_name
from paytally.session import run_concurrently
from paytally.sources.buckets import build_bucket_filter
from paytally.sources.csv_folder import (
    Deliveries,
    read_arrivals,
    read_file_table,
    stream_arrivals,
)
from paytally.sources.csv_schema import read_header_columns
from paytally.sources.csv_text import MISFITS, of_sources, read_typed, with_header
from paytally.sources.landed import (
    find_source,
    get_append_table,
    read_source,
    stream_source,
)
from paytally.sources.schemas import KNOWN_SOURCES, SOURCES, Columns
from paytally.sources.scratch import (
    materialize,
    is_small_input,
    new_scratch_path,
    unsorted_writes,
)
from paytally.sources.tables import Table
from paytally.streaming.lookups import materialize_bucketed
from paytally.streaming.running import run_available_now, build_foreach_batch_writer


def _if_known_source(value: Column) -> Column:
    """Return ``value`` for files from a known source, otherwise null."""
    return F.when(F.col("source_name").isin(*KNOWN_SOURCES), value)


def _materialize_chunks(files: DataFrame) -> DataFrame:
    """Return the same rows with large-file chunks materialized, so downstream steps don't repeat the splitting."""
    if is_small_input(files):
        return files
    # Partition by source so Parquet statistics can skip other sources. Unknown source names may not be path-safe.
    chunks = files.where("piece IS NOT NULL").withColumn(
        "known_source", _if_known_source(F.col("source_name"))
    )
    with unsorted_writes(files.sparkSession, partitions=len(KNOWN_SOURCES) + 1):
        materialized_chunks = materialize(chunks, partition_by="known_source").drop(
            "known_source"
        )
    unsplit_files = files.where("piece IS NULL")
    return (
        unsplit_files.unionByName(materialized_chunks)
        if materialized_chunks.inputFiles()
        else unsplit_files
    )


def _append_records(
    files: DataFrame, source: str, columns: Columns, out: str, batch_id: int
) -> DataFrame:
    """Append one source's records, read them back, and return each record's file id and populated field count."""
    typed_records = read_typed(
        of_sources(files, source), SOURCES.get(source, {}) | columns
    )
    landed_records = (
        get_append_table(files.sparkSession, out, source)
        .append(typed_records, batch_id)
        .last_appended()
    )
    aliases = [
        name if name in ("file_id", MISFITS) else f"c{index}"
        for index, name in enumerate(landed_records.columns)
    ]
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)"
        for name in aliases
        if name not in ("file_id", MISFITS)
    )
    return landed_records.toDF(*aliases).selectExpr(
        "file_id",
        f"{non_null_count} + if({MISFITS} IS NULL, 0, size({MISFITS})) AS filled",
    )


def _build_ledger_entries(files: DataFrame, record_stats: list[DataFrame]) -> DataFrame:
    # Ignored files may not be valid CSV, so skip parsing their content.
    files_with_header = with_header(
        files.withColumn("csv_text", _if_known_source(F.col("csv_text")).otherwise(""))
    )
    column_count = _if_known_source(F.size("header")).alias("width")
    file_stats = files_with_header.select(
        "file_id", "source_name", column_count, F.expr("int(NULL) AS filled")
    )
    return (
        union_by_name([file_stats, *record_stats])
        .groupBy("file_id")
        .agg(
            F.expr("max(source_name) AS source_name"),
            F.expr("if(max(width) IS NULL, 'ignored', 'landed') AS outcome"),
            F.expr("count(filled) AS row_count"),
            F.expr(
                "coalesce(count(filled) * max(width) - sum(filled), 0) AS null_fields"
            ),
        )
    )


def _land_batch(files: DataFrame, out: str, batch_id: int) -> None:
    spark = files.sparkSession
    schemas = read_header_columns(Deliveries(files))
    record_stats = run_concurrently(
        spark,
        lambda source: _append_records(files, source, schemas[source], out, batch_id),
        schemas,
    )
    Table(spark, f"{out}/ledger").append(
        _build_ledger_entries(files, record_stats), batch_id
    )


def build_landing_writer(deliveries: DataFrame, out: str) -> DataStreamWriter:
    """Build a writer that appends each file's typed records to its source table under the landing root ``out``.

    ``<out>/ledger`` gets one row per file. Undeclared columns are stored as strings, because future
    values might not match an inferred type.
    """

    def land_files(files: DataFrame, batch_id: int) -> None:
        _land_batch(_materialize_chunks(read_file_table(files)), out, batch_id)

    return build_foreach_batch_writer(deliveries, out, land_files)


def build_arrivals_writer(arrivals: DataFrame, out: str) -> DataStreamWriter:
    """Like ``build_landing_writer``, but for files arriving in a raw folder."""
    return build_foreach_batch_writer(
        arrivals,
        out,
        lambda paths, batch_id: _land_batch(read_arrivals(paths), out, batch_id),
    )


def validate_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each payment's comma-separated failed rules, or ``passed``."""
    # A small batch is broadcast to avoid shuffling the orders.
    referenced_orders = semi_join(orders.select("order_id"), payments, "order_id")
    known_orders = referenced_orders.distinct().withColumn("is_known", F.lit(True))
    failed_rules = F.concat_ws(
        ",",
        F.expr(
            "CASE WHEN order_id IS NULL THEN 'not_null' WHEN is_known IS NULL THEN 'relationships' END"
        ),
        F.when(~F.col("payment_type").isin(*PAYMENT_TYPES), "accepted_values"),
    )
    verdict = F.when(failed_rules == "", "passed").otherwise(failed_rules)
    return (
        join_dimension(payments, known_orders, "order_id")
        .withColumn("verdict", verdict)
        .drop("is_known")
    )


def build_quality_gate_writer(
    payments: DataFrame, orders: DataFrame, out: str
) -> DataStreamWriter:
    """Build a writer that appends valid payments to ``<out>/clean`` and invalid ones to ``<out>/quarantine``.

    Quarantined rows keep their verdict. Order ids are bucketed, so each micro-batch reads only the buckets it needs.
    """
    known_orders = materialize_bucketed(
        orders.select("order_id").distinct(), f"{out}/known_orders"
    )

    def validate_and_route(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_payments(
            batch_df, known_orders.where(build_bucket_filter(batch_df))
        ).persist()
        try:
            Table(batch_df.sparkSession, f"{out}/clean").append(
                validated.where("verdict = 'passed'").drop("verdict"), batch_id
            )
            Table(batch_df.sparkSession, f"{out}/quarantine").append(
                validated.where("verdict != 'passed'"), batch_id
            )
        finally:
            validated.unpersist()

    return build_foreach_batch_writer(payments, out, validate_and_route)


def stream_land_sources(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Land all available files exactly once, and return the ledger."""
    out = out or new_scratch_path(spark, "continuous-landing")
    if find_source(spark, root, "csv_files") is None:
        run_available_now(
            spark, build_arrivals_writer(stream_arrivals(spark, root), out)
        )
    else:
        run_available_now(
            spark, build_landing_writer(stream_source(spark, root, "csv_files"), out)
        )
    return Table(spark, f"{out}/ledger").read()


def stream_quality_gate(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Validate all available payments, and return the row count and total amount per verdict."""
    out = out or new_scratch_path(spark, "payment-gate")
    run_available_now(
        spark,
        build_quality_gate_writer(
            stream_source(spark, root, "order_payments"),
            read_source(spark, root, "orders"),
            out,
        ),
    )
    clean = Table(spark, f"{out}/clean").read().withColumn("verdict", F.lit("passed"))
    validated = clean.unionByName(Table(spark, f"{out}/quarantine").read())
    return validated.groupBy("verdict").agg(
        F.expr("count(*) AS row_count"), money.total("payment_value").alias("amount")
    )
