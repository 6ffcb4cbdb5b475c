SELECT
    order_id,
    order_status,
    order_purchase_timestamp AS ordered_at,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
    order_value, item_count, total_paid, payment_row_count, used_voucher, dominant_payment_type,
    paid_minus_value, recon_status,
    coalesce(order_id IN (SELECT order_id FROM order_updates UNION SELECT order_id FROM payment_updates), FALSE)
        AS refreshed
FROM corrected_totals
LEFT JOIN merge_order_updates USING (order_id)
