WITH strays AS (
    SELECT order_id AS stray_id, total_paid AS amount, lower(trim(order_id, ' ')) AS plain_id
    FROM order_balances
    ANTI JOIN stg_orders USING (order_id)
    WHERE recon_status = 'missing_items' AND total_paid > 0
), unpaid AS (
    SELECT order_id AS matched_order_id, order_value AS amount, lower(trim(order_id, ' ')) AS plain_id
    FROM order_balances
    WHERE recon_status = 'missing_payment' AND order_value > 0
), by_id AS (
    SELECT stray_id, matched_order_id, 'same_id' AS match_rule
    FROM (SELECT *, row_number() OVER (PARTITION BY amount, plain_id ORDER BY stray_id) AS place FROM strays)
    JOIN (SELECT *, row_number() OVER (PARTITION BY amount, plain_id ORDER BY matched_order_id) AS place FROM unpaid)
        USING (amount, plain_id, place)
), by_amount AS (
    SELECT stray_id, matched_order_id, 'same_amount' AS match_rule
    FROM (
        SELECT *, row_number() OVER (PARTITION BY amount ORDER BY stray_id) AS place
        FROM strays ANTI JOIN by_id USING (stray_id)
    )
    JOIN (
        SELECT *, row_number() OVER (PARTITION BY amount ORDER BY matched_order_id) AS place
        FROM unpaid ANTI JOIN by_id USING (matched_order_id)
    ) USING (amount, place)
)
SELECT stray_id, amount, matched_order_id, match_rule
FROM strays
LEFT JOIN (FROM by_id UNION ALL FROM by_amount) USING (stray_id)
