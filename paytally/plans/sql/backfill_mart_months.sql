WITH versions AS (
    SELECT order_id, recon_status, total_paid, gap, FALSE AS restated FROM order_totals
    UNION ALL
    SELECT order_id, recon_status, total_paid, gap, TRUE FROM corrected_totals
)
SELECT
    strftime(ordered_at, '%Y-%m') AS order_month,
    recon_status,
    count(*) AS order_count,
    coalesce(sum(total_paid::DECIMAL(18, 2)), 0)::DOUBLE AS total_paid,
    sum(gap)::DOUBLE AS net_gap,
    restated
FROM versions
LEFT JOIN stg_orders USING (order_id)
WHERE restated = coalesce(order_month BETWEEN '2023-10' AND '2023-12', FALSE)
GROUP BY ALL
