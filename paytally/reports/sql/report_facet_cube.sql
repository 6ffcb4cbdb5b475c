SELECT
    order_status, recon_status, dominant_payment_type, order_month,
    grouping(order_status, recon_status, dominant_payment_type, order_month)::INTEGER AS rolled_up,
    count(*) AS order_count,
    count(*) FILTER (recon_status = 'reconciled') AS reconciled_count,
    count(*) FILTER (recon_status = 'underpaid') AS underpaid_count,
    coalesce(sum(abs(gap)) FILTER (recon_status != 'reconciled'), 0)::DOUBLE AS flagged_gap
FROM selected_orders
GROUP BY CUBE (order_status, recon_status, dominant_payment_type, order_month)
HAVING count(*) > 0
