WITH current_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp AS ordered_at
    FROM merge_order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id, order_status, ordered_at) = 1
)
SELECT
    order_id, customer_id, order_status, ordered_at,
    sum(payment_value::DECIMAL(18, 2))::DOUBLE AS amount_held,
    coalesce(sum(payment_value::DECIMAL(18, 2)) FILTER (payment_type = 'voucher'), 0)::DOUBLE AS held_in_vouchers
FROM current_orders
JOIN merge_payment_updates USING (order_id)
WHERE lower(trim(order_status, ' ')) IN ('canceled', 'unavailable')
GROUP BY ALL
HAVING amount_held > 0
