WITH cards AS (
    SELECT
        (payment_value::DECIMAL(18, 2) * 100)::BIGINT AS cents,
        if(installments BETWEEN 1 AND 60, installments, 1) AS parts,
        (SELECT min(ordered_at) FROM stg_orders placed WHERE placed.order_id = payment.order_id) AS sold_at
    FROM stg_order_payments payment
    WHERE payment_type = 'credit_card' AND payment_value > 0
)
SELECT
    strftime(sold_at, '%Y-%m') AS order_month,
    strftime(sold_at + to_months(part::INTEGER), '%Y-%m') AS due_month,
    count(*) AS installment_count,
    sum(cents // parts + if(part = 1, cents % parts, 0)) / 100 AS amount_due
FROM (SELECT *, unnest(generate_series(1, parts)) AS part FROM cards)
GROUP BY ALL
