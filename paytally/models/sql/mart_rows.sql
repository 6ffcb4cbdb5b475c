SELECT totals.*, order_status, ordered_at, strftime(ordered_at, '%Y-%m') AS order_month
FROM order_totals totals
LEFT JOIN stg_orders USING (order_id)
