SELECT *
FROM (
    SELECT 'stg_order_items', order_id, item_number, (price::DECIMAL(18, 2) + freight::DECIMAL(18, 2))::DOUBLE
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', order_id, payment_number, payment_value
    FROM stg_order_payments
) children (model, order_id, child_number, amount)
ANTI JOIN stg_orders USING (order_id)
WHERE order_id IS NOT NULL
