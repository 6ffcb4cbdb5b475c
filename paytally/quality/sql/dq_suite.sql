WITH declared (model, column_name, rule) AS (
    VALUES
        ('stg_orders', 'order_id', 'unique'),
        ('stg_customers', 'customer_id', 'unique'),
        ('dim_customers', 'customer_unique_id', 'unique'),
        ('dim_products', 'product_id', 'unique'),
        ('int_order_payments', 'order_id', 'unique'),
        ('int_order_values', 'order_id', 'unique'),
        ('fct_order_reconciliation', 'order_id', 'unique'),
        ('stg_orders', 'order_id', 'not_null'),
        ('stg_orders', 'customer_id', 'not_null'),
        ('stg_customers', 'customer_id', 'not_null'),
        ('stg_order_items', 'order_id', 'not_null'),
        ('stg_order_items', 'product_id', 'not_null'),
        ('stg_order_payments', 'order_id', 'not_null'),
        ('dim_customers', 'customer_unique_id', 'not_null'),
        ('dim_products', 'product_id', 'not_null'),
        ('dim_products', 'category', 'not_null'),
        ('int_order_payments', 'order_id', 'not_null'),
        ('int_order_values', 'order_id', 'not_null'),
        ('fct_order_reconciliation', 'order_id', 'not_null'),
        ('fct_order_reconciliation', 'recon_status', 'not_null'),
        ('stg_order_items', 'order_id', 'relationships'),
        ('stg_order_payments', 'order_id', 'relationships'),
        ('stg_order_payments', 'payment_type', 'accepted_values'),
        ('fct_order_reconciliation', 'recon_status', 'accepted_values'),
        ('stg_order_reviews', 'review_score', 'between'),
        ('int_order_payments', 'total_paid', 'between'),
        ('int_order_values', 'order_value', 'between')
), broken AS (
    SELECT model, column_name, 'unique' AS rule FROM dq_unique
    UNION ALL SELECT model, column_name, 'not_null' FROM dq_not_null
    UNION ALL SELECT model, 'order_id', 'relationships' FROM dq_relationships
    UNION ALL SELECT model, column_name, 'accepted_values' FROM dq_accepted_values
    UNION ALL SELECT model, column_name, 'between' FROM dq_between
)
SELECT model, column_name, rule, count(broken.rule) AS failures, count(broken.rule) = 0 AS passed
FROM declared
LEFT JOIN broken USING (model, column_name, rule)
GROUP BY ALL
