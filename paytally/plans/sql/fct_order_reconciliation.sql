SELECT
    order_id, order_status, ordered_at, order_month, order_value, item_count, total_paid,
    payment_row_count, used_voucher, dominant_payment_type, paid_minus_value, recon_status
FROM mart_rows
