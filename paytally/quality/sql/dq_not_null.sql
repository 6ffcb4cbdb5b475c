SELECT *
FROM (
    SELECT 'stg_orders', 'order_id', coalesce(customer_id, order_status)
    FROM stg_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'customer_id', coalesce(order_id, order_status)
    FROM stg_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'stg_customers', 'customer_id', coalesce(customer_unique_id, city, state)
    FROM stg_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'stg_order_items', 'order_id', coalesce(product_id, seller_id)
    FROM stg_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'stg_order_items', 'product_id', coalesce(order_id, seller_id)
    FROM stg_order_items WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_order_payments', 'order_id', payment_type
    FROM stg_order_payments WHERE order_id IS NULL
    UNION ALL
    SELECT 'dim_customers', 'customer_unique_id', coalesce(city, state)
    FROM dim_customers WHERE customer_unique_id IS NULL
    UNION ALL
    SELECT 'dim_products', 'product_id', category
    FROM dim_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'dim_products', 'category', product_id
    FROM dim_products WHERE category IS NULL
    UNION ALL
    SELECT 'int_order_payments', 'order_id', dominant_payment_type
    FROM int_order_payments WHERE order_id IS NULL
    UNION ALL
    SELECT 'int_order_values', 'order_id', NULL
    FROM int_order_values WHERE order_id IS NULL
    UNION ALL
    SELECT 'fct_order_reconciliation', 'order_id',
        coalesce(order_status, order_month, dominant_payment_type, recon_status)
    FROM fct_order_reconciliation WHERE order_id IS NULL
    UNION ALL
    SELECT 'fct_order_reconciliation', 'recon_status',
        coalesce(order_id, order_status, order_month, dominant_payment_type)
    FROM fct_order_reconciliation WHERE recon_status IS NULL
) offenders (model, column_name, row_hint)
