"""Streaming monitors over the change logs: daily volume, refunds after cancellations, and retry storms.

Updates can arrive arbitrarily late or be duplicated. No watermark is used because it would drop late updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paytally.functions import money, wall_clock
from paytally.operators.joins import join_dimension, semi_join
from paytally.sources.buckets import BUCKET_COLUMN, build_bucket_filter, with_bucket
from paytally.sources.landed import stream_source
from paytally.sources.schemas import IS_DELETE
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table
from paytally.streaming.running import run_available_now, build_foreach_batch_writer


def build_daily_volume_writer(
    updates_df: DataFrame, out: str, late_after_hours: int = 24
) -> DataStreamWriter:
    """Aggregate deduplicated postings by day and payment type in ``<out>/daily``; also append late ones to ``<out>/late``."""
    is_late = f"received_at - changed_at > INTERVAL {int(late_after_hours)} HOURS"

    def update_daily_totals(postings_df: DataFrame, batch_id: int) -> None:
        Table(postings_df.sparkSession, f"{out}/late").append(
            postings_df.where(is_late), batch_id
        )
        metrics_df = postings_df.withColumn(
            "posting_date", wall_clock.day("changed_at")
        ).selectExpr(
            "posting_date",
            "payment_type",
            f"if({is_late}, 0L, 1L) AS on_time_count",
            f"if({is_late}, 0D, payment_value) AS on_time_amount",
            f"if({is_late}, 1L, 0L) AS late_count",
            f"if({is_late}, payment_value, 0D) AS late_amount",
        )
        daily_table = Table(postings_df.sparkSession, f"{out}/daily")
        if daily_table.exists():
            metrics_df = metrics_df.unionByName(daily_table.read())
        totals_df = metrics_df.groupBy("posting_date", "payment_type").agg(
            F.expr("sum(on_time_count) AS on_time_count"),
            money.total("on_time_amount").alias("on_time_amount"),
            F.expr("sum(late_count) AS late_count"),
            money.total("late_amount").alias("late_amount"),
        )
        daily_table.replace(totals_df, batch=batch_id)

    return build_foreach_batch_writer(
        updates_df.where(f"NOT {IS_DELETE}").dropDuplicates(["update_id"]),
        out,
        update_daily_totals,
        stateful=True,
    )


def _extend_history(events_df: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Append a batch to ``<out>/events`` and return the deduplicated event history of the orders in it.

    History is stored in a table rather than a single state entry, so it can grow to any length. Only the
    buckets of those orders are read; filtering on ``second`` (``changed_at`` in epoch seconds) skips more data.
    """
    history_table = Table(events_df.sparkSession, f"{out}/events")
    history_table.append(
        with_bucket(events_df).withColumn(
            "second", wall_clock.epoch_seconds("changed_at")
        ),
        batch_id,
    )
    return semi_join(
        history_table.read().where(build_bucket_filter(events_df)).drop(BUCKET_COLUMN),
        events_df,
        "order_id",
    ).distinct()


def compute_refund_outcomes(events_df: DataFrame, within_hours: int = 168) -> DataFrame:
    """Summarize refunds within ``within_hours`` after each order's first cancellation. Expects deduplicated events."""
    canceled_df = (
        events_df.where("NOT is_refund")
        .groupBy("order_id")
        .agg(F.expr("min(changed_at) AS canceled_at"))
    )
    is_refund_in_window = f"is_refund AND changed_at BETWEEN canceled_at AND canceled_at + INTERVAL {int(within_hours)} HOURS"
    return (
        join_dimension(events_df, canceled_df, "order_id", "inner")
        .groupBy("order_id", "canceled_at")
        .agg(
            F.expr(f"count_if({is_refund_in_window}) AS refund_count"),
            F.expr(
                f"min(if({is_refund_in_window}, changed_at, NULL)) AS first_refund_at"
            ),
            F.expr(
                f"if(count_if({is_refund_in_window}) > 0, 'refunded', 'no_refund') AS outcome"
            ),
        )
    )


def build_refund_monitor_writer(
    order_updates_df: DataFrame, payment_updates_df: DataFrame, out: str
) -> DataStreamWriter:
    """Upsert each canceled order's refund outcome into ``<out>/findings``. A refund may arrive before its cancellation."""
    event_columns = ("order_id", "update_id", "changed_at")
    cancellations_df = order_updates_df.where("order_status = 'canceled'").selectExpr(
        *event_columns, "FALSE AS is_refund"
    )
    refunds_df = payment_updates_df.where(IS_DELETE).selectExpr(
        *event_columns, "TRUE AS is_refund"
    )

    def upsert_outcomes(events_df: DataFrame, batch_id: int) -> None:
        outcomes_df = compute_refund_outcomes(_extend_history(events_df, out, batch_id))
        Table(events_df.sparkSession, f"{out}/findings").upsert(
            outcomes_df, ["order_id"], batch=batch_id
        )

    return build_foreach_batch_writer(
        cancellations_df.union(refunds_df), out, upsert_outcomes
    )


def find_bursts(updates_df: DataFrame, gap_minutes: int, min_updates: int) -> DataFrame:
    """Sessionize each order's deduplicated updates and return the sessions with at least ``min_updates`` updates.

    A gap longer than ``gap_minutes`` starts a new session. Updates are grouped into time slots of that length,
    so each slot belongs to one session. Only an order's slots are sorted, however many updates it has.
    """
    slotted_df = updates_df.withColumn(
        "slot", F.floor(wall_clock.epoch_seconds("changed_at") / (60 * gap_minutes))
    )
    slots_df = slotted_df.groupBy("order_id", "slot").agg(
        F.expr("min(changed_at) AS first_at"),
        F.expr("max(changed_at) AS last_at"),
        F.expr("count(*) AS updates"),
    )
    slot_window = "OVER (PARTITION BY order_id ORDER BY slot)"
    is_same_session = (
        f"first_at - lag(last_at) {slot_window} <= INTERVAL {int(gap_minutes)} MINUTES"
    )
    sessions_df = (
        slots_df.selectExpr("*", f"if({is_same_session}, NULL, first_at) AS opened_at")
        .selectExpr(
            "order_id", "slot", "updates", f"max(opened_at) {slot_window} AS started_at"
        )
        .withColumn(
            "updates", F.expr("sum(updates) OVER (PARTITION BY order_id, started_at)")
        )
        .where(F.col("updates") >= min_updates)
    )
    return (
        join_dimension(slotted_df, sessions_df, ["order_id", "slot"], "inner")
        .groupBy("order_id", "started_at")
        .agg(
            F.expr("max(changed_at) AS ended_at"),
            F.expr("count(*) AS update_count"),
            F.expr(f"count_if({IS_DELETE}) AS delete_count"),
            F.expr("count(DISTINCT payment_sequential) AS payments_touched"),
        )
    )


def build_burst_monitor_writer(
    updates_df: DataFrame, out: str, gap_minutes: int = 30, min_updates: int = 3
) -> DataStreamWriter:
    """Upsert each order's bursts into ``<out>/findings``. A late update may merge two bursts.

    A batch can only affect sessions that end at or after its earliest update minus one gap. History is therefore
    read from their earliest possible start: a stored burst's start, or a few gaps back for a shorter session.
    """
    gap_seconds = 60 * gap_minutes

    def upsert_bursts(events_df: DataFrame, batch_id: int) -> None:
        history_df = _extend_history(events_df, out, batch_id)
        bursts_table = Table(events_df.sparkSession, f"{out}/findings")
        cutoff = (
            events_df.select(wall_clock.epoch_seconds("min(changed_at)")).first()[0]
            or 0
        ) - gap_seconds
        is_affected = wall_clock.epoch_seconds("ended_at") >= cutoff
        lookback_start = cutoff - min_updates * gap_seconds
        stale_df = None
        if bursts_table.exists():
            stale_df = semi_join(
                bursts_table.read().where(is_affected), events_df, "order_id"
            )
            lookback_start = stale_df.select(
                F.least(
                    wall_clock.epoch_seconds("min(started_at)"), F.lit(lookback_start)
                )
            ).first()[0]
        bursts_df = find_bursts(
            history_df.where(F.col("second") >= lookback_start),
            gap_minutes,
            min_updates,
        )
        bursts_table.upsert(
            bursts_df.where(is_affected), ["order_id", "started_at"], stale_df, batch_id
        )

    columns = (
        "order_id",
        "update_id",
        "changed_at",
        "change_kind",
        "payment_sequential",
    )
    return build_foreach_batch_writer(updates_df.select(*columns), out, upsert_bursts)


def stream_daily_payment_volume(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Process all available postings and return on-time and late volume by day and payment type."""
    out = out or new_scratch_path(spark, "daily-volume")
    run_available_now(
        spark,
        build_daily_volume_writer(stream_source(spark, root, "payment_updates"), out),
    )
    return Table(spark, f"{out}/daily").read()


def stream_refund_watch(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Process all available order and payment updates and return whether each cancellation was refunded within seven days."""
    out = out or new_scratch_path(spark, "refund-watch")
    streams = (
        stream_source(spark, root, name)
        for name in ("order_updates", "payment_updates")
    )
    run_available_now(spark, build_refund_monitor_writer(*streams, out))
    return Table(spark, f"{out}/findings").read()


def stream_payment_bursts(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Process all available payment updates and return the detected bursts (retry storms)."""
    out = out or new_scratch_path(spark, "payment-bursts")
    run_available_now(
        spark,
        build_burst_monitor_writer(stream_source(spark, root, "payment_updates"), out),
    )
    return Table(spark, f"{out}/findings").read()
