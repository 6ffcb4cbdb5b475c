"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-priority neighbour, which shrinks a component of any
shape by a constant factor; fully contracted components are removed immediately. A chain of n nodes needs
O(log n) iterations, compared with n for label propagation. See Bögeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.joins import join_dimension
from paytally.sources.scratch import materialize

_MAX_JOINS_PER_PLAN = 4


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority_expr(node_col: str) -> str:
        return f"named_struct('priority', xxhash64({seed}, {node_col}), 'node', {node_col})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({priority_expr('a')}, {priority_expr('b')}) AS best",
    )
    return candidates.groupBy("node").agg(F.expr("min(best).node AS target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_dimension(
            edges,
            targets.selectExpr(f"node AS {endpoint}", f"target AS new_{endpoint}"),
            endpoint,
        )
    remaining = edges.where("new_a != new_b")
    return remaining.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node in edges ``(a, b)``. A component's ID is one of its nodes."""
    edges = materialize(edges)
    merge_history = []
    for iteration in count():
        # Reusing a seed for two iterations fully contracts a star graph of any size within those two.
        merge_history.append(_select_merge_targets(edges, seed=iteration // 2))
        edges = materialize(_contract_edges(edges, merge_history[-1]))
        if edges.isEmpty():
            break
    components = merge_history.pop().selectExpr("node", "target AS component")
    for depth, targets in enumerate(reversed(merge_history), start=1):
        resolved = join_dimension(
            targets, components.withColumnRenamed("node", "target"), "target"
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
        if depth % _MAX_JOINS_PER_PLAN == 0:
            components = materialize(components)
    return components


def group_linked_members(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group members transitively connected by shared links, returning each linked member and its ``component``.

    Members connect to their link's minimum member instead of pairwise, so a link with n members adds O(n) edges.
    """
    link_bounds = memberships.groupBy(link_col).agg(
        F.min(member_col).alias("a"), F.max(member_col).alias("greatest")
    )
    shared_links = link_bounds.where("a != greatest").drop("greatest")
    edges = (
        join_dimension(memberships, shared_links, link_col, "inner")
        .selectExpr("a", f"{member_col} AS b")
        .where("a != b")
    )
    return connected_components(edges.distinct()).withColumnRenamed("node", member_col)
