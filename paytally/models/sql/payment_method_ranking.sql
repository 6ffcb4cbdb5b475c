SELECT
    order_id,
    payment_type,
    count(*) AS payment_row_count,
    round(sum(payment_value::DECIMAL(18, 4)), 2)::DOUBLE AS method_paid,
    row_number() OVER (
        PARTITION BY order_id ORDER BY method_paid DESC NULLS LAST, payment_type NULLS LAST
    )::INTEGER AS method_rank
FROM stg_order_payments
GROUP BY order_id, payment_type
