WITH lines AS (
    SELECT order_id, seller_id, price::DECIMAL(18, 2) + freight::DECIMAL(18, 2) AS worth,
        worth::DOUBLE / sum(worth) OVER (PARTITION BY order_id) AS share
    FROM stg_order_items
    WHERE worth > 0
)
SELECT
    seller_id,
    count(DISTINCT order_id) AS order_count,
    sum(worth)::DOUBLE AS sold_value,
    count(DISTINCT order_id) FILTER (recon_status != 'reconciled') AS flagged_count,
    coalesce(sum(share * -paid_minus_value) FILTER (recon_status != 'reconciled' AND gap < 0), 0) AS shortfall,
    coalesce(sum(share * paid_minus_value) FILTER (recon_status != 'reconciled' AND gap > 0), 0) AS surplus
FROM lines
JOIN order_balances USING (order_id)
GROUP BY seller_id
