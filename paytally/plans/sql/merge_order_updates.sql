SELECT *, NULL::BIGINT AS last_update_id
FROM raw_orders
ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at), update_id
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
