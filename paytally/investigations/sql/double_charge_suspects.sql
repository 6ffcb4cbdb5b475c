SELECT
    order_id,
    payment_type,
    (amount * 100)::BIGINT AS amount_cents,
    count(*) AS charge_count,
    count(DISTINCT payment_number) AS distinct_numbers,
    (amount * (count(*) - 1))::DOUBLE AS surplus,
    abs(amount * (count(*) - 1) - gap) <= 0.01 AS explains_gap
FROM (SELECT *, payment_value::DECIMAL(18, 2) AS amount FROM stg_order_payments)
JOIN order_balances USING (order_id)
WHERE recon_status = 'overpaid_or_interest' AND payment_type IS NOT NULL AND amount > 0
GROUP BY order_id, payment_type, amount, gap
HAVING count(*) > 1
