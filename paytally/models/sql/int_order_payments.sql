SELECT totals.*, dominant.dominant_payment_type
FROM (
    SELECT
        order_id,
        count(*) AS payment_row_count,
        count(DISTINCT payment_type) AS distinct_payment_types,
        count(*) FILTER (payment_type = 'voucher') > 0 AS used_voucher,
        round(sum(payment_value::DECIMAL(18, 4)), 2)::DOUBLE AS total_paid
    FROM stg_order_payments
    GROUP BY order_id
) totals
LEFT JOIN dominant_payment_type dominant USING (order_id)
