WITH links (table_name, column_name, parent_table) AS (
    VALUES
        ('raw_orders', 'customer_id', 'raw_customers'),
        ('raw_order_items', 'order_id', 'raw_orders'),
        ('raw_order_items', 'product_id', 'raw_products'),
        ('raw_order_items', 'seller_id', 'raw_sellers'),
        ('raw_order_payments', 'order_id', 'raw_orders'),
        ('raw_order_reviews', 'order_id', 'raw_orders'),
        ('raw_products', 'product_category_name', 'raw_category_translation')
), children (table_name, column_name, value) AS (
    SELECT 'raw_orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name FROM raw_products
), parents (parent_table, value) AS (
    SELECT 'raw_customers', customer_id FROM raw_customers
    UNION SELECT 'raw_orders', order_id FROM raw_orders
    UNION SELECT 'raw_products', product_id FROM raw_products
    UNION SELECT 'raw_sellers', seller_id FROM raw_sellers
    UNION SELECT 'raw_category_translation', product_category_name FROM raw_category_translation
), matched AS (
    SELECT table_name, column_name, value, is_child, is_parent
    FROM (SELECT *, TRUE AS is_child FROM children)
    FULL JOIN (SELECT *, TRUE AS is_parent FROM links JOIN parents USING (parent_table) WHERE value IS NOT NULL)
        USING (table_name, column_name, value)
)
SELECT
    table_name, column_name, parent_table,
    count(is_child) AS row_count,
    count(is_child) FILTER (value IS NULL) AS null_rows,
    count(value) FILTER (is_parent IS NULL) AS dangling_rows,
    count(DISTINCT value) FILTER (is_parent IS NULL) AS dangling_keys,
    count(value) FILTER (is_child IS NULL) AS unused_parent_keys
FROM links
LEFT JOIN matched USING (table_name, column_name)
GROUP BY ALL
