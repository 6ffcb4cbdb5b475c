WITH RECURSIVE buyers AS (
    SELECT customer_unique_id, count(*) FILTER (recon_status = 'underpaid') / count(*) AS base
    FROM dim_orders
    LEFT JOIN order_balances USING (order_id)
    GROUP BY ALL
), edges AS (
    SELECT DISTINCT customer_unique_id, base, seller_id
    FROM stg_order_items
    JOIN dim_orders USING (order_id)
    JOIN buyers USING (customer_unique_id)
    WHERE seller_id IS NOT NULL
), scores (step, seller_id, score) AS (
    SELECT 1, seller_id, avg(base) FROM edges GROUP BY seller_id
    UNION ALL
    SELECT step + 1, seller_id, avg(buyer_score)
    FROM (
        SELECT step, seller_id, 0.15 * base + 0.85 * avg(score) OVER (PARTITION BY customer_unique_id) AS buyer_score
        FROM scores
        JOIN edges USING (seller_id)
        WHERE step < 10
    )
    GROUP BY step, seller_id
)
SELECT
    seller_id,
    buyer_count,
    max(score) FILTER (step = 1) AS direct_risk,
    max(score) FILTER (step = 10) AS spread_risk
FROM scores
JOIN (SELECT seller_id, count(*) AS buyer_count FROM edges GROUP BY ALL) USING (seller_id)
GROUP BY ALL
