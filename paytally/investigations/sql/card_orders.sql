SELECT *
FROM order_balances
JOIN (
    SELECT order_id, max(installments) AS installments
    FROM stg_order_payments
    WHERE payment_type = 'credit_card'
    GROUP BY ALL
) USING (order_id)
WHERE dominant_payment_type = 'credit_card' AND total_paid IS NOT NULL AND order_value > 0
