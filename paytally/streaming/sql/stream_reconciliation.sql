SELECT order_id, item_count, order_value, payment_row_count, total_paid, used_voucher, paid_minus_value, recon_status
FROM order_balances
