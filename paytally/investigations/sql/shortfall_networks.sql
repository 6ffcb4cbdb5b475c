WITH RECURSIVE ties AS (
    SELECT order_id, role, party
    FROM (
        SELECT order_id, 'buyer' AS role, customer_unique_id AS party FROM dim_orders
        UNION
        SELECT order_id, 'seller', seller_id FROM stg_order_items
    )
    JOIN order_balances USING (order_id)
    WHERE party IS NOT NULL
    WINDOW same_party AS (PARTITION BY role, party)
    QUALIFY recon_status = 'underpaid'
        AND 10 * count(*) FILTER (recon_status = 'underpaid') OVER same_party >= count(*) OVER same_party
), links AS (
    SELECT DISTINCT one.order_id AS here, other.order_id AS there FROM ties one JOIN ties other USING (role, party)
), reach (order_id, reached) AS (
    SELECT order_id, order_id FROM order_balances WHERE recon_status = 'underpaid'
    UNION
    SELECT order_id, there FROM reach JOIN links ON here = reached
)
SELECT reach.order_id, min(reached) AS network_id, count(*) AS network_size, -sum(gap)::DOUBLE AS network_shortfall
FROM reach
JOIN order_balances balance ON balance.order_id = reached
GROUP BY reach.order_id
