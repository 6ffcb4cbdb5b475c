SELECT
    order_id, order_status, dominant_payment_type, order_value, total_paid, paid_minus_value,
    rank() OVER (ORDER BY gap) AS queue_rank
FROM selected_orders
WHERE recon_status = 'underpaid'
