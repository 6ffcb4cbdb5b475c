SELECT dominant_payment_type, count(*) AS order_count, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS count_rank
FROM selected_orders
GROUP BY dominant_payment_type
