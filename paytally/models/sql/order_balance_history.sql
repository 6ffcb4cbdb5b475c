WITH moments AS (
    SELECT order_id, changed_at AS moment FROM payment_updates
    UNION
    SELECT order_id, NULL FROM payment_updates
), winners AS (
    SELECT *
    FROM moments
    JOIN payment_updates USING (order_id)
    WHERE changed_at <= moment
    QUALIFY row_number() OVER (
        PARTITION BY order_id, moment, payment_sequential ORDER BY changed_at DESC, update_id DESC
    ) = 1
), live AS (
    SELECT order_id, moment, 1 AS counted, payment_type, payment_value FROM winners WHERE change_kind != 'delete'
    UNION ALL
    SELECT order_id, moment, 1, payment_type, payment_value
    FROM moments
    JOIN raw_order_payments USING (order_id)
    ANTI JOIN winners USING (order_id, moment, payment_sequential)
    UNION ALL
    SELECT order_id, moment, NULL, NULL, NULL FROM moments
), totals AS (
    SELECT
        order_id,
        moment,
        count(counted) AS payment_row_count,
        sum(payment_value::DECIMAL(18, 2)) AS paid,
        coalesce(paid, 0) - coalesce(order_value, 0)::DECIMAL(18, 2) AS gap,
        count(*) FILTER (payment_type = 'voucher') > 0 AS used_voucher,
        item_count,
        order_value
    FROM live
    LEFT JOIN int_order_values USING (order_id)
    GROUP BY order_id, moment, item_count, order_value
)
SELECT
    order_id,
    moment AS changed_at,
    payment_row_count,
    paid::DOUBLE AS total_paid,
    order_value,
    gap::DOUBLE AS paid_minus_value,
    CASE
        WHEN payment_row_count = 0 AND item_count IS NULL THEN 'absent'
        WHEN paid IS NULL THEN 'missing_payment'
        WHEN order_value IS NULL THEN 'missing_items'
        WHEN gap > 0.01 THEN 'overpaid_or_interest'
        WHEN gap < -0.01 THEN if(used_voucher, 'voucher_reduced', 'underpaid')
        ELSE 'reconciled'
    END AS recon_status
FROM totals
