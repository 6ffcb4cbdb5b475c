WITH lines AS (
    SELECT order_id, item_number, sum(price::DECIMAL(18, 2) + freight::DECIMAL(18, 2)) AS owed,
        sum(owed) OVER (PARTITION BY order_id ORDER BY item_number) AS owed_so_far
    FROM stg_order_items
    WHERE order_id IS NOT NULL AND item_number IS NOT NULL
    GROUP BY order_id, item_number
    HAVING owed > 0
), payments AS (
    SELECT order_id, payment_number, sum(payment_value::DECIMAL(18, 2)) AS paid,
        sum(paid) OVER (PARTITION BY order_id ORDER BY payment_number) AS paid_so_far
    FROM stg_order_payments
    WHERE order_id IS NOT NULL AND payment_number IS NOT NULL
    GROUP BY order_id, payment_number
    HAVING paid > 0
), moves AS (
    SELECT order_id, payment_number, item_number,
        least(owed_so_far, paid_so_far) - greatest(owed_so_far - owed, paid_so_far - paid) AS amount
    FROM lines
    JOIN payments USING (order_id)
    WHERE amount > 0
)
SELECT * REPLACE (amount::DOUBLE AS amount)
FROM (
    SELECT * FROM moves
    UNION ALL
    SELECT order_id, payment_number, NULL, max(paid) - coalesce(sum(amount), 0)
    FROM payments LEFT JOIN moves USING (order_id, payment_number)
    GROUP BY order_id, payment_number
    UNION ALL
    SELECT order_id, NULL, item_number, max(owed) - coalesce(sum(amount), 0)
    FROM lines LEFT JOIN moves USING (order_id, item_number)
    GROUP BY order_id, item_number
)
WHERE amount > 0
