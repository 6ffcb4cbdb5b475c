SELECT order_month, sum(abs(gap))::DOUBLE AS abs_gap
FROM selected_orders
WHERE recon_status != 'reconciled' AND order_month IS NOT NULL
GROUP BY order_month
