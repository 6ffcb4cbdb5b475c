SELECT 'stg_order_reviews' AS model, 'review_score' AS column_name, order_id, review_score::DOUBLE AS bad_value
FROM stg_order_reviews WHERE review_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'int_order_payments', 'total_paid', order_id, total_paid
FROM int_order_payments WHERE total_paid < 0
UNION ALL
SELECT 'int_order_values', 'order_value', order_id, order_value
FROM int_order_values WHERE order_value < 0
