SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'dim_customers', 'customer_unique_id', customer_unique_id FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'int_order_payments', 'order_id', order_id FROM int_order_payments
    UNION ALL SELECT 'int_order_values', 'order_id', order_id FROM int_order_values
    UNION ALL SELECT 'fct_order_reconciliation', 'order_id', order_id FROM fct_order_reconciliation
) keys (model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
