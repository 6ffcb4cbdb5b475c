WITH dated (table_name, moment) AS (
    SELECT 'raw_orders', order_purchase_timestamp FROM raw_orders
    UNION ALL SELECT 'raw_order_reviews', review_answer_timestamp FROM raw_order_reviews
    UNION ALL SELECT 'csv_files', delivered_at FROM csv_files
    UNION ALL SELECT 'order_updates', received_at FROM order_updates
    UNION ALL SELECT 'payment_updates', received_at FROM payment_updates
)
SELECT
    table_name,
    max(moment) FILTER (moment <= TIMESTAMP '2024-03-01') AS latest_at,
    (epoch_us(TIMESTAMP '2024-03-01') - epoch_us(latest_at)) // 1000000 AS age_seconds,
    count(*) FILTER (moment > TIMESTAMP '2024-03-01') AS future_rows,
    count(dated.table_name) - count(moment) AS undated_rows,
    coalesce(age_seconds <= 86400, FALSE) AS is_fresh
FROM unnest(['raw_orders', 'raw_order_reviews', 'csv_files', 'order_updates', 'payment_updates']) names (table_name)
LEFT JOIN dated USING (table_name)
GROUP BY table_name
