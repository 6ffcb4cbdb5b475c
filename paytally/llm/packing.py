"""Best-fit packing of token pieces into training sequences, in bulk-synchronous supersteps.

Each superstep range-sorts the waiting pieces together with the gaps (remaining capacity) of open sequences,
largest first. Matching is equivalent to a stack-based sweep in that order, where a gap pushes slots and a
piece pops one: the piece gets the smallest gap that fits and that no higher-ranked piece has taken. The stack
height is a prefix sum, and a slot is popped at the height at which it was pushed, so each row can compute its
own height and each height can be swept independently. Gap sizes are then updated for the next superstep.

Matching is global across partitions. Only counts per size are collected to the driver.
"""

from dataclasses import astuple, dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.rows import create_report_df, union_by_name
from paytally.sources.scratch import materialize

_GAP, _WAITING, _PLACED = range(3)
# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33
# A piece's size class is capacity // length. Pieces in classes up to this value are considered long.
_NUM_LONG_CLASSES = 3


@dataclass(frozen=True)
class _Run:
    """Consecutive rows with the same kind and size in one range partition of the sorted state."""

    part: int
    kind: int
    size: int
    first_place: int
    count: int


def _sort_by_range(state_df: DataFrame) -> DataFrame:
    """Materialize the state in sweep order. The sort key includes the id so common sizes do not skew partitions."""
    sort_keys = [
        F.col("kind") == _PLACED,
        F.desc("size"),
        "kind",
        F.coalesce("item", "sequence"),
    ]
    sorted_df = state_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    materialized_df = materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    return materialized_df.withColumn("part", F.shiftright("place", _ROW_BITS))


def _collect_runs(state_df: DataFrame) -> list[_Run]:
    """Collect the runs in sweep order. Returns at most one run per partition, plus two per size."""
    runs = (
        state_df.groupBy("part", "kind", "size")
        .agg(F.min("place"), F.count("*"))
        .collect()
    )
    return sorted((_Run(*run) for run in runs), key=lambda run: run.first_place)


def _min_additional_sequences(runs: list[_Run], capacity: int) -> int:
    """Return a lower bound on new sequences needed: pieces at or above each size must fit by volume and count.

    While long pieces remain, sequences are opened only for the longest size class, as in best-fit decreasing.
    Otherwise long pieces would spread across the sequences that shorter pieces will need.
    """
    counts = np.zeros((2, capacity + 1), np.int64)
    sizes = np.arange(capacity + 1)
    for run in runs:
        counts[run.kind, run.size] += run.count
    lower_bound = 0
    waiting_sizes = np.flatnonzero(counts[_WAITING])
    size_classes = capacity // waiting_sizes
    for size in (
        waiting_sizes[size_classes == size_classes[-1]]
        if size_classes[-1] <= _NUM_LONG_CLASSES
        else waiting_sizes
    ):
        gap_counts = counts[_GAP, size:]
        piece_counts = counts[_WAITING, size:]
        excess_volume = (piece_counts - gap_counts) @ sizes[size:]
        excess_count = piece_counts.sum() - gap_counts @ (sizes[size:] // size)
        lower_bound = max(
            lower_bound,
            -(-excess_volume // capacity),
            -(-excess_count // (capacity // size)),
        )
    return int(lower_bound)


def _with_heights(state_df: DataFrame, runs: list[_Run]) -> DataFrame:
    """Add the stack ``height``, returning one row per piece and one per gap slot that will be filled.

    Each gap has ``max(1, gap size // largest waiting piece size)`` slots.
    """
    max_piece_size = max(run.size for run in runs if run.kind == _WAITING)
    height_deltas = [
        max(1, run.size // max_piece_size) if run.kind == _GAP else -1 for run in runs
    ]
    heights = list(
        accumulate(
            (delta * run.count for delta, run in zip(height_deltas, runs)), initial=0
        )
    )
    suffix_minima = list(accumulate(reversed(heights[1:]), min))[::-1]
    run_heights_df = create_report_df(
        state_df.sparkSession,
        [
            (*astuple(run), *height_stats)
            for run, *height_stats in zip(runs, height_deltas, heights, suffix_minima)
        ],
        "part long, kind int, size long, first_place long, count long, rise long, carry long, lowest_later long",
    )
    height_before = F.col("carry") + (F.col("place") - F.col("first_place")) * F.col(
        "rise"
    )
    low = F.greatest(height_before, "lowest_later") + 1
    high = height_before + F.col("rise")
    row_heights = F.when(F.col("kind") == _WAITING, F.array(height_before)).when(
        low <= high, F.sequence(low, high)
    )
    return state_df.join(
        F.broadcast(run_heights_df), ["part", "kind", "size"]
    ).withColumn("height", F.explode(row_heights))


def _run_superstep(state_df: DataFrame, runs: list[_Run], capacity: int) -> DataFrame:
    """Match pieces to gaps and update gap sizes. Each height has at most two rows per size, and each sequence one."""
    height_window = Window.partitionBy("height").orderBy(F.desc("size"), "kind")
    matched_df = _with_heights(state_df, runs).withColumn(
        "sequence", F.lag("sequence").over(height_window)
    )
    columns = ["kind", "size", "item", "sequence"]
    combined_df = matched_df.where(F.col("kind") == _WAITING).select(columns)
    combined_df = combined_df.union(
        state_df.where(F.col("kind") == _GAP).select(columns)
    )

    is_gap = F.col("kind") == _GAP
    sequence_window = Window.partitionBy(
        F.coalesce("sequence", -1 - F.col("item"))
    ).orderBy("kind", F.desc("size"), "item")
    used_tokens = F.sum(
        F.when(is_gap, capacity - F.col("size")).otherwise(F.col("size"))
    )
    total_used_tokens = used_tokens.over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    updated_df = combined_df.select(
        F.when(is_gap, _GAP)
        .when(F.isnull("sequence"), _WAITING)
        .otherwise(_PLACED)
        .alias("kind"),
        F.when(is_gap, capacity - total_used_tokens)
        .otherwise(F.col("size"))
        .alias("size"),
        "item",
        "sequence",
        (used_tokens.over(sequence_window) - F.col("size")).alias("offset"),
    )
    min_piece_size = min(run.size for run in runs if run.kind == _WAITING)
    return updated_df.where(F.col("size") >= min_piece_size)


def pack_best_fit(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a contiguous, zero-based ``offset``.

    Supersteps shuffle only ids and lengths. Their count depends on the spread of lengths and rarely reaches ten.
    Pieces of equal length, including duplicate rows, are placed in input order. Rows with a null or
    non-positive length are not packed and get nulls. A length above ``capacity`` raises ``ValueError``.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    items_df = pieces_df.selectExpr(
        "struct(*) AS row",
        "monotonically_increasing_id() AS item",
        "bigint(length) AS size",
    )
    items_df = materialize(items_df)
    initial_exprs = [
        f"{_WAITING} AS kind",
        "size",
        "item",
        "bigint(NULL) AS sequence",
        "bigint(NULL) AS offset",
    ]
    state_df = items_df.where("size > 0").selectExpr(*initial_exprs)
    placement_dfs = []
    num_sequences = 0
    while True:
        state_df = _sort_by_range(state_df)
        placement_dfs.append(
            state_df.where(F.col("kind") == _PLACED).select(
                "item", "sequence", "offset"
            )
        )
        state_df = state_df.where(F.col("kind") != _PLACED)
        runs = _collect_runs(state_df)
        if all(run.kind == _GAP for run in runs):
            break
        if runs[0].size > capacity:
            raise ValueError(
                f"A piece of {runs[0].size} tokens fits no sequence of {capacity}"
            )
        new_run = _Run(
            -1, _GAP, capacity, num_sequences, _min_additional_sequences(runs, capacity)
        )
        num_sequences += new_run.count
        new_gaps_df = spark.range(
            new_run.first_place,
            num_sequences,
            numPartitions=len({run.part for run in runs}),
        ).selectExpr(
            f"{new_run.part}L AS part",
            f"{_GAP} AS kind",
            f"{capacity}L AS size",
            "id AS sequence",
            "id AS place",
        )
        state_df = _run_superstep(
            union_by_name([state_df, new_gaps_df]), [new_run, *runs], capacity
        )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence"))
        .withField("offset", F.col("offset"))
    )
    return (
        items_df.join(union_by_name(placement_dfs), "item", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = {
        "ids": concatenated_ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return sequences_df.withColumns(columns).drop("pieces")
