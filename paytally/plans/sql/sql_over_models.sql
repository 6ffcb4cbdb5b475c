SELECT category, recon_status, count(*) AS order_count, sum(abs(gap))::DOUBLE AS abs_gap
FROM (
    SELECT DISTINCT order_id, coalesce(category, 'unknown') AS category, recon_status, gap
    FROM order_balances
    JOIN stg_order_items USING (order_id)
    LEFT JOIN dim_products USING (product_id)
)
GROUP BY ALL
