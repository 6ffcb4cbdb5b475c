"""First-in, first-out (FIFO) allocation of funds to claims."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paytally.operators.ordered import (
    lead,
    forward_fill,
    build_ordered_groups,
    running_sum,
)


def allocate(
    entries: DataFrame, pool_keys: Sequence[str], census: DataFrame | None = None
) -> DataFrame:
    """Allocate funds to claims within each pool, processing both in ascending ID order.

    Each entry has the ``pool_keys`` columns, positive ``cents`` and an ID in either ``fund`` or ``claim``;
    the other is null. The result has the same columns, with one row per allocation of a fund to a claim.
    Unallocated amounts have a null ``claim``, and unfunded amounts have a null ``fund``.

    Running sums map funds and claims to intervals of the cumulative amount. Each segment between adjacent
    endpoints belongs to one fund and one claim, so the output has no more rows than the input and funds are
    never joined to claims. See ``build_ordered_groups`` for ``census``.
    """
    running_totals = build_ordered_groups(
        entries, pool_keys, ["fund", "claim"], census
    ).scan(
        _funded=running_sum("if(fund IS NULL, 0, cents)"),
        _claimed=running_sum("if(claim IS NULL, 0, cents)"),
    )
    endpoints = running_totals.rows.selectExpr(
        *pool_keys, "fund", "claim", "if(fund IS NULL, _claimed, _funded) AS _end"
    )
    # With endpoints in descending order, a forward fill gives the fund and claim that cover each segment.
    segments = build_ordered_groups(
        endpoints, pool_keys, ["-_end", "fund IS NULL"], census
    ).scan(
        _fund=forward_fill("fund"), _claim=forward_fill("claim"), _start=lead("_end")
    )
    allocations = segments.rows.selectExpr(
        *pool_keys,
        "_fund AS fund",
        "_claim AS claim",
        "_end - coalesce(_start, 0) AS cents"
    )
    return allocations.where("cents > 0")
