WITH everyone AS (
    SELECT seller_id, min(state) AS seller_state
    FROM (SELECT seller_id, state FROM stg_sellers UNION ALL SELECT seller_id, NULL FROM stg_order_items)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
), sales AS (
    SELECT seller_id, order_id, count(*) AS lines, sum(price::DECIMAL(18, 2)) AS sold FROM stg_order_items GROUP BY ALL
), scores AS (
    SELECT order_id, avg(review_score) AS score FROM stg_order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT
    seller_id,
    seller_state,
    coalesce(sum(lines), 0)::BIGINT AS line_count,
    coalesce(sum(sold), 0)::DOUBLE AS revenue,
    count(order_id) AS order_count,
    count(*) FILTER (delivered_to_customer_at::DATE > estimated_delivery_at::DATE) AS late_count,
    count(*) FILTER (recon_status = 'underpaid') AS underpaid_count,
    avg(score) AS mean_score
FROM everyone
LEFT JOIN sales USING (seller_id)
LEFT JOIN dim_orders USING (order_id)
LEFT JOIN order_balances USING (order_id)
LEFT JOIN scores USING (order_id)
GROUP BY ALL
