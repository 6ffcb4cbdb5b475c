SELECT
    order_id, item_number, product_id, seller_id, price, freight,
    (price::DECIMAL(18, 2) + freight::DECIMAL(18, 2))::DOUBLE AS line_value,
    ordered_at::DATE AS order_date,
    order_status,
    customer_unique_id,
    state AS customer_state,
    coalesce(category, 'unknown') AS category,
    seller_state
FROM stg_order_items
LEFT JOIN dim_orders USING (order_id)
LEFT JOIN (SELECT product_id, min(category) AS category FROM dim_products GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT seller_id, min(state) AS seller_state FROM stg_sellers GROUP BY ALL) USING (seller_id)
