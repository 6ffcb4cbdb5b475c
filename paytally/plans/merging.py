"""Apply change logs to landed sources, so that late-arriving rows and corrections need no full reload."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import wall_clock
from paytally.operators.joins import join_dimension
from paytally.sources.landed import find_source, read_source
from paytally.sources.schemas import IS_DELETE, SOURCES
from paytally.sources.scratch import new_scratch_path
from paytally.sources.tables import Table


@dataclass(frozen=True)
class ChangeLog:
    """A CDC feed of full rows for a source. The latest change per key wins, regardless of arrival order.

    Each stored row records its last change, and deleted rows are kept as tombstones, so that a late-arriving
    older change can neither overwrite nor restore them.
    """

    feed: str
    source: str
    key: tuple[str, ...]
    is_delete: str = "FALSE"

    def apply(self, source_df: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the source rows with all updates applied, plus ``last_update_id``. Nothing is written."""
        return self.overlay(source_df, self._winners(self._versions(updates)))

    def overlay(self, source_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
        """Return the source rows after applying the upserts and deletes from a table of merged updates."""
        unchanged_df = join_dimension(
            source_df, latest_updates.select(*self.key), self.key, "anti"
        )
        return self.live_rows(self.unchanged(unchanged_df).unionByName(latest_updates))

    def unchanged(self, source_df: DataFrame) -> DataFrame:
        """Add default change-tracking columns to the source rows, for a table's initial load."""
        return source_df.selectExpr(
            "*",
            "CAST(NULL AS TIMESTAMP_NTZ) AS last_changed_at",
            "bigint(NULL) AS last_update_id",
            "FALSE AS is_deleted",
        )

    def merge(
        self, table: Table, updates: DataFrame, batch_id: int | None = None
    ) -> None:
        """Merge one batch of updates into a table. Only keys whose latest version changes are written."""
        latest_updates = self._winners(self._versions(updates))
        if table.exists():
            # Parquet statistics let this filter skip stored rows that have never been updated.
            stored = table.read().where("last_update_id IS NOT NULL")
            stored_versions = stored.selectExpr(
                *self.key, "struct(last_changed_at, last_update_id) AS stored_mark"
            )
            is_newer = "stored_mark IS NULL OR struct(last_changed_at, last_update_id) > stored_mark"
            latest_updates = (
                latest_updates.join(stored_versions, list(self.key), "left")
                .where(is_newer)
                .drop("stored_mark")
            )
        table.upsert(latest_updates, self.key, batch=batch_id)

    def live_rows(self, stored: DataFrame) -> DataFrame:
        """Return the rows of a merged table, excluding tombstones."""
        return stored.where("NOT is_deleted").select(
            *SOURCES[self.source], "last_update_id"
        )

    def _versions(self, updates: DataFrame) -> DataFrame:
        return updates.selectExpr(
            *SOURCES[self.source],
            "changed_at AS last_changed_at",
            "update_id AS last_update_id",
            f"{self.is_delete} AS is_deleted",
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        non_key_columns = [
            column for column in SOURCES[self.source] if column not in self.key
        ]
        latest_expr = f"max(struct(last_changed_at, last_update_id, is_deleted, {', '.join(non_key_columns)})) AS latest"
        return (
            versions.groupBy(*self.key)
            .agg(F.expr(latest_expr))
            .select(*self.key, "latest.*")
        )


ORDER_LOG = ChangeLog("order_updates", "orders", ("order_id",))
PAYMENT_LOG = ChangeLog(
    "payment_updates", "order_payments", ("order_id", "payment_sequential"), IS_DELETE
)


def read_source_with_changes(
    spark: SparkSession, root: str, log: ChangeLog
) -> DataFrame:
    """Read a landed source with its full change log applied, or unchanged if ``root`` has no such log."""
    source_df = read_source(spark, root, log.source)
    updates = find_source(spark, root, log.feed)
    return (
        log.live_rows(log.unchanged(source_df))
        if updates is None
        else log.apply(source_df, updates)
    )


def split_by_arrival(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change log by ``received_at`` into batches of roughly equal size, earliest first."""
    arrival_seconds = wall_clock.epoch_seconds("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        updates.agg(F.percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
        or []
    )[:-1]
    batch_index = sum(
        ((arrival_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [updates.where(batch_index == i) for i in range(num_batches)]


def merge_log(
    spark: SparkSession, root: str, log: ChangeLog, out: str, batches: int
) -> DataFrame:
    """Merge a full change log in batches into the table at ``out``, initializing it from the landed source if needed."""
    table = Table(spark, out)
    if not table.exists():
        table.replace(log.unchanged(read_source(spark, root, log.source)))
    for updates in split_by_arrival(read_source(spark, root, log.feed), batches):
        log.merge(table, updates)
    return log.live_rows(table.read())


def merge_order_updates(
    spark: SparkSession, root: str, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert late-arriving orders and status changes, and return the stored orders."""
    return merge_log(
        spark, root, ORDER_LOG, out or new_scratch_path(spark, "orders"), batches
    )


def merge_payment_updates(
    spark: SparkSession, root: str, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge late-arriving payments, corrections and deletes, and return the stored payments."""
    return merge_log(
        spark, root, PAYMENT_LOG, out or new_scratch_path(spark, "payments"), batches
    )
