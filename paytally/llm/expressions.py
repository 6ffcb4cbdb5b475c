"""A helper for reusing subexpressions in complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
