WITH methods AS (
    SELECT order_id, payment_type, count(*) AS payments, sum(payment_value::DECIMAL(18, 2)) AS paid
    FROM merge_payment_updates
    GROUP BY ALL
), corrected AS (
    SELECT
        order_id,
        sum(payments)::BIGINT AS payment_row_count,
        count(*) FILTER (payment_type = 'voucher') > 0 AS used_voucher,
        sum(paid)::DOUBLE AS total_paid,
        if(order_id IS NULL, NULL, list(payment_type ORDER BY paid DESC, payment_type)[1]) AS dominant_payment_type
    FROM methods
    GROUP BY order_id
)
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
FULL JOIN corrected USING (order_id)
