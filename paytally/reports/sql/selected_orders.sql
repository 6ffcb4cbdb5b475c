SELECT *
FROM mart_rows
WHERE order_status IS NOT NULL AND dominant_payment_type IS NOT NULL
