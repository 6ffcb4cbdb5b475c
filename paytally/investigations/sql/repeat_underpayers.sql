WITH underpaid AS (
    SELECT *, order_number - row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_number) AS streak
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS order_count FROM dim_orders)
    JOIN order_balances USING (order_id)
    WHERE recon_status = 'underpaid' AND customer_unique_id IS NOT NULL
)
SELECT
    customer_unique_id,
    order_count,
    count(*) AS underpaid_count,
    -sum(gap)::DOUBLE AS total_shortfall,
    max(streak_length) AS longest_streak,
    max(ordered_at) AS last_underpaid_at
FROM (SELECT *, count(*) OVER (PARTITION BY customer_unique_id, streak) AS streak_length FROM underpaid)
GROUP BY ALL
HAVING count(*) > 1
