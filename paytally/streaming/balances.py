"""Streaming updates to order balances and the investigation queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paytally.models.reconciliation import UNDERPAID, compute_order_balances
from paytally.models.staging import stage_source
from paytally.operators.joins import join_dimension
from paytally.operators.rows import union_by_name
from paytally.plans.merging import PAYMENT_LOG
from paytally.sources.buckets import BUCKET_COLUMN, build_bucket_filter, with_bucket
from paytally.sources.landed import read_source, stream_source
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table
from paytally.streaming.lookups import materialize_bucketed
from paytally.streaming.running import run_available_now, build_foreach_batch_writer


def _compute_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    return compute_order_balances(
        stage_source("order_items", items), stage_source("order_payments", payments)
    )


def build_balances_writer(
    items: DataFrame, payments: DataFrame, out: str
) -> DataStreamWriter:
    """Build a writer that upserts changed order balances into ``<out>/balances``.

    The streams are unioned and aggregated instead of joined, so the state is only a few numbers per order
    and arrival order doesn't matter.
    """

    def upsert_balances(updated_balances: DataFrame, batch_id: int) -> None:
        Table(updated_balances.sparkSession, f"{out}/balances").upsert(
            updated_balances, ["order_id"], batch=batch_id
        )

    return build_foreach_batch_writer(
        _compute_balances(items, payments), out, upsert_balances, stateful=True
    )


def build_unassigned_writer(
    items: DataFrame, payments: DataFrame, out: str
) -> DataStreamWriter:
    """Build a writer that routes rows with a null order id to the Parquet folder ``<out>/unassigned``."""
    streams = {"order_items": items, "order_payments": payments}
    rows = union_by_name(
        stream.selectExpr(f"'{name}' AS source_name", "*")
        for name, stream in streams.items()
    )
    writer = rows.where("order_id IS NULL").writeStream.format("parquet")
    return writer.options(
        path=f"{out}/unassigned", checkpointLocation=f"{out}/unassigned_checkpoint"
    )


def _derive_cases(balances: DataFrame, was_underpaid: str) -> DataFrame:
    state = f"CASE WHEN NOT {UNDERPAID} THEN 'closed' WHEN {was_underpaid} THEN 'still_open' ELSE 'opened' END"
    cases = balances.where(f"{was_underpaid} OR {UNDERPAID}")
    return cases.selectExpr(
        "order_id",
        f"{state} AS case_state",
        "recon_status",
        "total_paid",
        "paid_minus_value",
    )


def build_queue_writer(
    updates: DataFrame, items: DataFrame, payments: DataFrame, out: str
) -> DataStreamWriter:
    """Build a writer that opens, updates and closes cases in ``<out>/queue`` as payment updates arrive.

    A new queue is initialized from the landed data. The landed data and update history are bucketed, so each
    micro-batch reads and reconciles only the affected orders.
    """
    queue = Table(updates.sparkSession, f"{out}/queue")
    history = Table(updates.sparkSession, f"{out}/updates")
    if not queue.exists():
        queue.replace(_derive_cases(_compute_balances(items, payments), UNDERPAID))
    items = materialize_bucketed(
        stage_source("order_items", items).select("order_id", "price", "freight"),
        f"{out}/landed_items",
    )
    payments = materialize_bucketed(payments, f"{out}/landed_payments")

    def update_queue(batch_df: DataFrame, batch_id: int) -> None:
        history.append(with_bucket(batch_df), batch_id)
        affected_orders = batch_df.select("order_id").distinct()
        bucket_filter = build_bucket_filter(batch_df)
        order_items, landed_payments, payment_updates = (
            join_dimension(
                df.where(bucket_filter).drop(BUCKET_COLUMN),
                affected_orders,
                "order_id",
                "semi",
            )
            for df in (items, payments, history.read())
        )
        initial_balances, current_balances = (
            compute_order_balances(order_items, stage_source("order_payments", df))
            for df in (
                landed_payments,
                PAYMENT_LOG.apply(landed_payments, payment_updates),
            )
        )
        balances = current_balances.join(
            initial_balances.selectExpr("order_id", f"{UNDERPAID} AS was_underpaid"),
            "order_id",
            "left",
        )
        queue.upsert(
            _derive_cases(balances, "was_underpaid"),
            ["order_id"],
            affected_orders,
            batch_id,
        )

    return build_foreach_batch_writer(updates, out, update_queue)


def stream_reconciliation(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Reconcile all available order items and payments, and return each order's current balance."""
    out = out or new_scratch_path(spark, "live-balances")
    items, payments = (
        stream_source(spark, root, name) for name in ("order_items", "order_payments")
    )
    run_available_now(
        spark,
        build_balances_writer(items, payments, out),
        build_unassigned_writer(items, payments, out),
    )
    return Table(spark, f"{out}/balances").read()


def stream_underpaid_queue(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Apply all available payment updates, and return the initially or currently underpaid orders."""
    out = out or new_scratch_path(spark, "live-queue")
    items, payments = (
        read_source(spark, root, name) for name in ("order_items", "order_payments")
    )
    run_available_now(
        spark,
        build_queue_writer(
            stream_source(spark, root, "payment_updates"), items, payments, out
        ),
    )
    return Table(spark, f"{out}/queue").read()
