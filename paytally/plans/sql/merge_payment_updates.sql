SELECT *, NULL::BIGINT AS last_update_id
FROM raw_order_payments
ANTI JOIN payment_updates USING (order_id, payment_sequential)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, change_kind), update_id
FROM payment_updates
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_kind != 'delete'
