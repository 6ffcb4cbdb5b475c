SELECT
    *,
    (coalesce(total_paid, 0)::DECIMAL(18, 2) - coalesce(order_value, 0)::DECIMAL(18, 2)) AS gap,
    gap::DOUBLE AS paid_minus_value,
    CASE
        WHEN total_paid IS NULL THEN 'missing_payment'
        WHEN order_value IS NULL THEN 'missing_items'
        WHEN gap > 0.01 THEN 'overpaid_or_interest'
        WHEN gap < -0.01 THEN if(used_voucher, 'voucher_reduced', 'underpaid')
        ELSE 'reconciled'
    END AS recon_status
FROM int_order_values
FULL JOIN int_order_payments USING (order_id)
