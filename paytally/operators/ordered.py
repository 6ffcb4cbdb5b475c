"""Skew-tolerant window functions.

A standard window processes each group in a single task. Here, groups with hot keys are range-partitioned
into consecutive slices. Each slice is scanned independently and then combined with a carry value from
the other slices, as in a parallel prefix sum. All other groups use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.operators.hot_keys import find_hot_keys
from paytally.operators.joins import join_dimension
from paytally.sources.scratch import materialize, reusable

_UNSLICED = -1


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into steps so that it can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce
    finish: Callable[[Column], Column] = lambda value: value


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(expr: str) -> WindowScan:
    """Sum a non-null SQL expression up to and including the current row."""
    return WindowScan(
        lambda window: F.sum(F.expr(expr)).over(_cumulative_frame(window)),
        lambda sort_key: F.sum(F.expr(expr)),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda partial_sum, carry: partial_sum + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> WindowScan:
    """Number the rows in each group from 1, using 64-bit integers."""
    return running_sum("1")


def group_sum(expr: str) -> WindowScan:
    """Sum a SQL expression over each row's entire group."""
    return WindowScan(
        lambda window: F.sum(F.expr(expr)).over(_unbounded_frame(window)),
        lambda sort_key: F.sum(F.expr(expr)),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda partial_sum, carry: F.coalesce(carry, partial_sum),
    )


def _offset_scan(expr: str, offset_fn: Callable, boundary_agg: Callable) -> WindowScan:
    # Wrap the value in a struct to distinguish a null value from having no adjacent row in this slice.
    wrapped = F.expr(f"named_struct('value', {expr})")
    return WindowScan(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        finish=lambda wrapper: wrapper["value"],
    )


def lag(expr: str) -> WindowScan:
    """Get a SQL expression's value from the previous row, or null for a group's first row."""
    return _offset_scan(expr, F.lag, F.max_by)


def lead(expr: str) -> WindowScan:
    """Get a SQL expression's value from the next row, or null for a group's last row."""
    return _offset_scan(expr, F.lead, F.min_by)


def forward_fill(expr: str) -> WindowScan:
    """Get a SQL expression's last non-null value up to and including the current row."""
    column = F.expr(expr)
    return WindowScan(
        lambda window: F.last(column, ignorenulls=True).over(_cumulative_frame(window)),
        lambda sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with partition keys and a sort order for window scans. Created by ``build_ordered_groups``."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_slice") if self.is_sliced else self.frame

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column for each named scan."""
        if self.is_sliced:
            return replace(self, frame=self._scan_slices(scans))
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {
            name: scan.finish(scan.within_slice(window)) for name, scan in scans.items()
        }
        return replace(self, frame=self.frame.withColumns(columns))

    def _scan_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        carry_window = Window.partitionBy(*self.keys).orderBy("_slice")
        sort_key = F.struct(*self.order)
        carry_cols = {name: f"_carried_{name}" for name in scans}
        carries = (
            self.frame.where(F.col("_slice") != _UNSLICED)
            .groupBy(*slice_keys)
            .agg(
                *(
                    scan.summarise_slice(sort_key).alias(carry_cols[name])
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: scans[name].across_slices(
                        F.col(carry_cols[name]), carry_window
                    )
                    for name in scans
                }
            )
        )
        partial_results = self.frame.withColumns(
            {name: scan.within_slice(slice_window) for name, scan in scans.items()}
        )
        # Safe to broadcast: range slices yield at most one carry per hot key plus one per slice; ``HotKeys`` caps both.
        joined = join_dimension(
            partial_results, F.broadcast(carries), slice_keys, nulls_match=True
        )
        results = {
            name: scan.finish(scan.combine(F.col(name), F.col(carry_cols[name])))
            for name, scan in scans.items()
        }
        return joined.withColumns(results).drop(*carry_cols.values())


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    census: DataFrame | None = None,
) -> OrderedGroups:
    """Group rows by ``keys`` and order each group by SQL expressions, ascending with nulls first.

    ``order_by`` should be unique within a group, since ties cannot be split across slices. Hot keys are
    detected in ``census``, a DataFrame that is cheap to scan and has at least as many rows per key, such as
    the upstream source. If it is omitted, ``df`` is materialized first to avoid recomputation.
    """
    sort_cols = [F.expr(expr) for expr in order_by]
    if census is None:
        df = census = reusable(df)
    skew = find_hot_keys(census, keys)
    if skew is None:
        return OrderedGroups(df, keys, sort_cols, is_sliced=False)
    skewed = join_dimension(df, F.broadcast(skew.keys), keys, "semi", nulls_match=True)
    non_skewed = join_dimension(
        df, F.broadcast(skew.keys), keys, "anti", nulls_match=True
    )
    # Range bounds are resampled on every evaluation, so materialize the slices to keep them stable.
    sliced = materialize(
        skewed.repartitionByRange(skew.slices, *keys, *sort_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    combined = non_skewed.withColumn("_slice", F.lit(_UNSLICED)).unionByName(sliced)
    return OrderedGroups(combined, keys, sort_cols, is_sliced=True)


def collapse_runs(
    groups: OrderedGroups, value_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` into one row, using null-safe equality.

    ``version`` numbers a group's runs from 1. ``valid_from`` is the ``time_col`` of a run's first row and
    ``valid_to`` is that of the next run. ``run_length`` is the row count and ``is_last`` marks the final run.
    """
    state_expr = f"struct({', '.join(value_cols)})"
    run_starts = (
        groups.scan(_row=row_number(), _rows=group_sum("1"), _before=lag(state_expr))
        .where(f"NOT _before <=> {state_expr}")
        .scan(version=row_number(), valid_to=lead(time_col), _next_row=lead("_row"))
    )
    return run_starts.rows.selectExpr(
        *groups.keys,
        "version",
        *value_cols,
        f"{time_col} AS valid_from",
        "valid_to",
        "_next_row IS NULL AS is_last",
        "coalesce(_next_row, _rows + 1) - _row AS run_length",
    )


def with_global_rank(df: DataFrame, expr: str, output_col: str) -> DataFrame:
    """Add a global rank by a non-null SQL expression: 1 plus the number of rows with a lower value.

    Only distinct values are scanned, so this scales to any number of ties.
    """
    df = reusable(df.withColumn("_value", F.expr(expr)))
    value_counts = df.groupBy("_value").agg(
        F.expr("count(*) AS _ties"), F.expr("0 AS _all")
    )
    cumulative = (
        build_ordered_groups(value_counts, ["_all"], ["_value"])
        .scan(_through=running_sum("_ties"))
        .rows
    )
    ranks = cumulative.selectExpr("_value", f"_through - _ties + 1 AS {output_col}")
    return join_dimension(df, ranks, "_value").drop("_value")


def exact_median(
    df: DataFrame, keys: Sequence[str], expr: str, output_col: str
) -> DataFrame:
    """Compute each group's median of a non-null SQL expression, averaging the middle two values for even counts.

    Avoids Spark's built-in ``median``, which holds all of a group's distinct values in one task's memory.
    """
    value_counts = df.groupBy(*keys, F.expr(expr).alias("_value")).agg(
        F.expr("count(*) AS _ties")
    )
    cumulative = build_ordered_groups(value_counts, keys, ["_value"]).scan(
        _through=running_sum("_ties"), _rows=group_sum("_ties")
    )
    middle_values = cumulative.rows.where(
        "2 * _through >= _rows AND 2 * (_through - _ties) <= _rows"
    )
    return middle_values.groupBy(*keys).agg(F.avg("_value").alias(output_col))
