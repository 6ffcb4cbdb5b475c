"""Skew detection: find keys with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.rows import create_report_df
from paytally.sources.scratch import is_small_input

# Spark config key and default value for the hot key threshold.
HOT_KEY_ROWS = ("spark.paytally.hotKeyRows", "200000")

_MIN_HOT_KEY_BOUND = 10_000
_SAMPLE_ROWS_PER_HOT_KEY = 100
# Size slices at a fraction of the threshold, since both row counts and range bounds are estimates.
_SLICES_PER_THRESHOLD = 8


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys and the number of slices (range partitions) to spread their rows across.

    Both counts are capped at the larger of 10,000 and the shuffle partition count, which is sized for the
    input. Any key beyond that cap has fewer rows than an average task, so it does not need splitting.
    """

    keys: DataFrame
    slices: int


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """The keys with more than about ``spark.paytally.hotKeyRows`` rows, or ``None`` if there are none.

    They are estimated from a sample of the key columns. They decide only how work is divided, never
    what it returns.
    """
    if is_small_input(df):
        return None
    threshold = int(df.sparkSession.conf.get(*HOT_KEY_ROWS))
    upper_bound = max(
        _MIN_HOT_KEY_BOUND,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_key_counts = (
        sample_counts.where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(upper_bound)
    )
    if not hot_key_counts:
        return None
    estimated_hot_rows = sum(row["count"] for row in hot_key_counts) / fraction
    num_slices = min(
        upper_bound, int(_SLICES_PER_THRESHOLD * estimated_hot_rows / threshold)
    )
    return HotKeys(
        create_report_df(
            df.sparkSession, hot_key_counts, sample_counts.schema.toDDL()
        ).select(*keys),
        num_slices,
    )
