"""Date and time arithmetic on timezone-naive (``TIMESTAMP_NTZ``) values.

``date_format`` and ``timestampdiff`` convert these values through the session time zone, which
shifts them around daylight-saving transitions. These expressions are independent of that setting.
Every function takes SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(timestamp: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.expr(f"CAST({timestamp} AS DATE)")


def month(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.expr(f"substring(CAST(CAST({timestamp} AS DATE) AS STRING), 1, 7)")


def month_index(year_month: str) -> Column:
    """Convert a ``yyyy-MM`` string to a sequential month index."""
    return F.expr(
        f"int(substring({year_month}, 1, 4)) * 12 + int(substring({year_month}, 6, 2))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.expr(f"CAST(({end}) - ({start}) AS BIGINT)")


def epoch_seconds(timestamp: str) -> Column:
    """Return the number of whole seconds since 0001-01-01 00:00:00 (not the Unix epoch)."""
    return seconds_between("TIMESTAMP_NTZ '0001-01-01 00:00:00'", timestamp)
