WITH declared (model, layer, upstream) AS (
    VALUES
        ('stg_orders', 'bronze', []),
        ('stg_customers', 'bronze', []),
        ('stg_order_items', 'bronze', []),
        ('stg_order_payments', 'bronze', []),
        ('stg_order_reviews', 'bronze', []),
        ('stg_products', 'bronze', []),
        ('stg_sellers', 'bronze', []),
        ('stg_category_translation', 'bronze', []),
        ('dim_customers', 'silver', ['stg_customers']),
        ('dim_products', 'silver', ['stg_products', 'stg_category_translation']),
        ('int_order_values', 'silver', ['stg_order_items']),
        ('int_order_payments', 'silver', ['stg_order_payments']),
        ('fct_order_reconciliation', 'gold',
            ['stg_orders', 'stg_order_items', 'stg_order_payments', 'int_order_values', 'int_order_payments'])
), tested AS (
    SELECT model, count(*) AS rules, count(*) FILTER (NOT passed) AS broken FROM dq_suite GROUP BY model
), gated AS (
    SELECT *, EXISTS (SELECT 1 FROM tested other WHERE other.broken > 0 AND other.model IN upstream) AS skipped
    FROM declared
    LEFT JOIN tested USING (model)
)
SELECT
    model,
    layer,
    CASE WHEN skipped THEN 'skipped' WHEN broken > 0 THEN 'failed' ELSE 'passed' END AS status,
    coalesce(rules, 0)::INTEGER AS rule_count,
    if(skipped, NULL, coalesce(broken, 0))::INTEGER AS failed_rules
FROM gated
