WITH cases AS (
    SELECT order_id FROM order_balances WHERE recon_status = 'underpaid'
), kept_orders AS (
    SELECT * FROM raw_orders SEMI JOIN cases USING (order_id)
), kept_items AS (
    SELECT * FROM raw_order_items SEMI JOIN cases USING (order_id)
)
SELECT 'orders' AS source_name, (SELECT count(*) FROM raw_orders) AS source_rows, count(*) AS kept_rows
FROM kept_orders
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM raw_order_items), count(*)
FROM kept_items
UNION ALL
SELECT 'order_payments', (SELECT count(*) FROM raw_order_payments), count(*)
FROM raw_order_payments SEMI JOIN cases USING (order_id)
UNION ALL
SELECT 'order_reviews', (SELECT count(*) FROM raw_order_reviews), count(*)
FROM raw_order_reviews SEMI JOIN cases USING (order_id)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*)
FROM raw_customers parent SEMI JOIN kept_orders kept ON parent.customer_id IS NOT DISTINCT FROM kept.customer_id
UNION ALL
SELECT 'products', (SELECT count(*) FROM raw_products), count(*)
FROM raw_products parent SEMI JOIN kept_items kept ON parent.product_id IS NOT DISTINCT FROM kept.product_id
UNION ALL
SELECT 'sellers', (SELECT count(*) FROM raw_sellers), count(*)
FROM raw_sellers parent SEMI JOIN kept_items kept ON parent.seller_id IS NOT DISTINCT FROM kept.seller_id
UNION ALL
SELECT 'category_translation', count(*), count(*)
FROM raw_category_translation
