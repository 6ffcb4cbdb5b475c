WITH spellings (table_name, column_name, spelling) AS (
    SELECT 'raw_orders', 'order_status', order_status FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'customer_city', customer_city FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'customer_state', customer_state FROM raw_customers
    UNION ALL SELECT 'raw_order_payments', 'payment_type', payment_type FROM raw_order_payments
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
    UNION ALL SELECT 'raw_sellers', 'seller_city', seller_city FROM raw_sellers
    UNION ALL SELECT 'raw_sellers', 'seller_state', seller_state FROM raw_sellers
)
SELECT
    table_name, column_name, spelling,
    first_value(spelling) OVER (
        PARTITION BY table_name, column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
    ) AS usual_spelling,
    count(*) AS occurrences
FROM spellings
WHERE spelling IS NOT NULL
GROUP BY table_name, column_name, spelling
QUALIFY spelling != usual_spelling
