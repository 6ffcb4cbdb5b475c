SELECT order_id, payment_type AS dominant_payment_type
FROM payment_method_ranking
WHERE method_rank = 1 AND order_id IS NOT NULL
