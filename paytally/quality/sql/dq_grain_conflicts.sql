WITH variants (table_name, key, copies) AS (
    SELECT 'raw_orders', [order_id], copies
    FROM (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
    UNION ALL
    SELECT 'raw_customers', [customer_id], copies
    FROM (SELECT *, count(*) AS copies FROM raw_customers GROUP BY ALL)
    UNION ALL
    SELECT 'raw_order_items', [order_id, order_item_id::TEXT], copies
    FROM (SELECT *, count(*) AS copies FROM raw_order_items GROUP BY ALL)
    UNION ALL
    SELECT 'raw_order_payments', [order_id, payment_sequential::TEXT], copies
    FROM (SELECT *, count(*) AS copies FROM raw_order_payments GROUP BY ALL)
    UNION ALL
    SELECT 'raw_order_reviews', [review_id, order_id], copies
    FROM (SELECT *, count(*) AS copies FROM raw_order_reviews GROUP BY ALL)
    UNION ALL
    SELECT 'raw_products', [product_id], copies
    FROM (SELECT *, count(*) AS copies FROM raw_products GROUP BY ALL)
    UNION ALL
    SELECT 'raw_sellers', [seller_id], copies
    FROM (SELECT *, count(*) AS copies FROM raw_sellers GROUP BY ALL)
    UNION ALL
    SELECT 'raw_category_translation', [product_category_name], copies
    FROM (SELECT *, count(*) AS copies FROM raw_category_translation GROUP BY ALL)
), keys AS (
    SELECT table_name, list_count(key) = len(key) AS keyed, sum(copies) AS key_rows, count(*) AS kinds
    FROM variants
    GROUP BY table_name, key
)
SELECT
    table_name,
    coalesce(sum(key_rows), 0)::BIGINT AS row_count,
    coalesce(sum(key_rows) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (keyed) AS distinct_keys,
    count(*) FILTER (keyed AND key_rows > 1) AS repeated_keys,
    count(*) FILTER (keyed AND kinds > 1) AS conflicting_keys,
    coalesce(sum(key_rows - kinds) FILTER (keyed), 0)::BIGINT AS surplus_copies
FROM unnest([
    'raw_orders', 'raw_customers', 'raw_order_items', 'raw_order_payments',
    'raw_order_reviews', 'raw_products', 'raw_sellers', 'raw_category_translation'
]) names (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
