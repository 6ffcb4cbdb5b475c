SELECT
    order_id,
    lag(payment_number, 1, 0) OVER (PARTITION BY order_id ORDER BY payment_number) + 1 AS first_missing,
    payment_number - 1 AS last_missing,
    recon_status,
    paid_minus_value
FROM (SELECT DISTINCT order_id, payment_number FROM stg_order_payments WHERE payment_number >= 1)
JOIN order_balances USING (order_id)
QUALIFY first_missing <= last_missing
