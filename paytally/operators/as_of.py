"""As-of (point-in-time) joins against versioned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.ordered import forward_fill, build_ordered_groups
from paytally.operators.rows import union_by_name


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, event_id_col: str
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from`` at or before ``time_col``.

    ``versions`` needs ``valid_from`` and ``version`` columns, as produced by ``collapse_runs``. Events and
    versions are unioned into one timeline per key, which avoids the fan-out of a range join.
    """
    version_cols = [column for column in versions.columns if column != key]
    changes = versions.select(
        key,
        F.col("valid_from").alias(time_col),
        F.struct(*version_cols).alias("_change"),
    )
    order_by = [time_col, "_change IS NULL", "_change.version", event_id_col]
    timelines = build_ordered_groups(
        union_by_name([events, changes]), [key], order_by
    ).scan(_valid=forward_fill("_change"))
    return timelines.rows.where("_change IS NULL").select(*events.columns, "_valid.*")
