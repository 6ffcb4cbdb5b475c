"""Graph analysis of orders, buyers and sellers: linked-order netting, underpayment clusters and risk propagation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.models.dimensions import purchases
from paytally.models.reconciliation import FLAGGED, TOLERANCE, UNDERPAID, order_balances
from paytally.models.staging import stg_order_items, stg_order_reviews
from paytally.operators.components import group_linked_members
from paytally.operators.joins import join_dimension
from paytally.operators.rows import union_by_name
from paytally.sources.scratch import materialize, reusable

_STEPS_PER_PLAN = 3


def net_linked_orders(reviews: DataFrame, balances: DataFrame) -> DataFrame:
    """Return one row per order linked to another by shared reviews, with its connected component's net payment gap."""
    edges = reviews.select("order_id", "review_id").dropna()
    members = materialize(group_linked_members(edges, "order_id", "review_id"))
    groups = (
        members.join(balances, "order_id", "left")
        .groupBy("component")
        .agg(
            F.expr("min(order_id) AS group_id"),
            F.expr("count(*) AS group_size"),
            F.expr(f"count_if({FLAGGED}) AS flagged_count"),
            money.total("paid_minus_value").alias("group_gap"),
        )
    )
    nets_out = f"flagged_count > 0 AND abs(group_gap) <= {TOLERANCE}D AS nets_out"
    return join_dimension(members, groups, "component").selectExpr(
        "* EXCEPT (component)", nets_out
    )


def cluster_underpaid_orders(
    balances: DataFrame,
    orders_with_buyers: DataFrame,
    items: DataFrame,
    threshold_denominator: int = 10,
) -> DataFrame:
    """Return one row per underpaid order with its connected component, linking orders through suspect parties.

    A buyer or seller is suspect if at least ``1 / threshold_denominator`` of its orders are underpaid.
    """
    balances = materialize(
        balances.selectExpr(
            "order_id", f"if({UNDERPAID}, -paid_minus_value, NULL) AS shortfall"
        )
    )
    buyers = orders_with_buyers.selectExpr(
        "order_id", "concat('buyer ', customer_unique_id) AS party"
    )
    sellers = items.selectExpr(
        "order_id", "concat('seller ', seller_id) AS party"
    ).distinct()
    order_parties = materialize(
        join_dimension(
            union_by_name([buyers, sellers]).where("party IS NOT NULL"),
            balances,
            "order_id",
            "inner",
        )
    )
    party_flags = order_parties.groupBy("party").agg(
        F.expr(
            f"{int(threshold_denominator)} * count(shortfall) >= count(*) AS is_suspect"
        )
    )
    edges = join_dimension(
        order_parties.where("shortfall IS NOT NULL"),
        party_flags.where("is_suspect"),
        "party",
        "semi",
    )
    underpaid_orders = balances.where("shortfall IS NOT NULL").join(
        group_linked_members(edges, "order_id", "party"), "order_id", "left"
    )
    members = materialize(
        underpaid_orders.withColumn("component", F.coalesce("component", "order_id"))
    )
    networks = members.groupBy("component").agg(
        F.expr("min(order_id) AS network_id"),
        F.expr("count(*) AS network_size"),
        money.total("shortfall").alias("network_shortfall"),
    )
    return join_dimension(members, networks, "component").drop("component", "shortfall")


def _assign_node_ids(nodes: DataFrame, id_column: str) -> DataFrame:
    """Add a numeric surrogate key that is cheaper to shuffle than the original id. Materialize to keep it stable."""
    return materialize(nodes.withColumn(id_column, F.monotonically_increasing_id()))


def _build_trade_graph(
    balances: DataFrame, orders_with_buyers: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sellers with their node ids and direct risk, and one ``(buyer, seller, base)`` edge per trading pair."""
    order_buyers = reusable(
        orders_with_buyers.select("order_id", "customer_unique_id").dropna()
    )
    balances_by_buyer = order_buyers.join(balances, "order_id", "left").groupBy(
        "customer_unique_id"
    )
    buyers = _assign_node_ids(
        balances_by_buyer.agg(F.expr(f"count_if({UNDERPAID}) / count(*) AS base")),
        "buyer",
    )
    trades = join_dimension(
        items.select("order_id", "seller_id").dropna(),
        order_buyers,
        "order_id",
        "inner",
    )
    pairs = join_dimension(
        trades.drop("order_id").distinct(), buyers, "customer_unique_id", "inner"
    )
    pairs = materialize(pairs.drop("customer_unique_id"))
    direct_risk = pairs.groupBy("seller_id").agg(
        F.expr("count(*) AS buyer_count"), F.expr("avg(base) AS direct_risk")
    )
    sellers = _assign_node_ids(direct_risk, "seller")
    return sellers, materialize(
        join_dimension(pairs, sellers, "seller_id", "inner").select(
            "buyer", "seller", "base"
        )
    )


def propagate_risk(
    balances: DataFrame,
    orders_with_buyers: DataFrame,
    items: DataFrame,
    num_iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute each seller's direct underpayment risk and its propagated risk after ``num_iterations``.

    A buyer's base risk is the fraction of their orders that are underpaid. In each iteration, a seller's score is
    the mean of its buyers' scores; a buyer's score then combines their base risk, weighted by ``restart_prob``,
    with the mean of their sellers' scores. Iterations within one query plan reuse the edge shuffles.
    """
    sellers, edges = _build_trade_graph(balances, orders_with_buyers, items)
    seller_scores = sellers.selectExpr("seller", "direct_risk AS score")
    buyer_score_expr = F.expr(
        f"{float(restart_prob)}D * max(base) + {1 - float(restart_prob)}D * avg(score) AS score"
    )
    for iteration in range(1, num_iterations):
        buyer_scores = (
            join_dimension(edges, seller_scores, "seller", "inner")
            .groupBy("buyer")
            .agg(buyer_score_expr)
        )
        seller_scores = (
            join_dimension(edges, buyer_scores, "buyer", "inner")
            .groupBy("seller")
            .agg(F.expr("avg(score) AS score"))
        )
        if iteration % _STEPS_PER_PLAN == 0:
            seller_scores = materialize(seller_scores)
    return sellers.join(
        seller_scores.withColumnRenamed("score", "spread_risk"), "seller"
    ).drop("seller")


def linked_order_netting(spark: SparkSession, root: str) -> DataFrame:
    """Group orders linked by shared reviews, such as split checkouts, and check whether their payment gaps net out."""
    return net_linked_orders(
        stg_order_reviews(spark, root), order_balances(spark, root)
    )


def shortfall_networks(spark: SparkSession, root: str) -> DataFrame:
    """Cluster underpaid orders into cases linked by buyers and sellers with frequent shortfalls."""
    return cluster_underpaid_orders(
        order_balances(spark, root),
        purchases(spark, root),
        stg_order_items(spark, root),
    )


def seller_risk_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Score sellers by their exposure to underpayment."""
    return propagate_risk(
        order_balances(spark, root),
        purchases(spark, root),
        stg_order_items(spark, root),
    )
