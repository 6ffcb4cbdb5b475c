SELECT *
FROM order_totals
WHERE order_id IS NOT NULL
