WITH sides (side, source_rows, mart_rows, source_amount, mart_amount) AS (
    SELECT
        'items',
        (SELECT count(*) FROM stg_order_items),
        coalesce(sum(item_count), 0)::BIGINT,
        (SELECT coalesce(sum(price::DECIMAL(18, 2) + freight::DECIMAL(18, 2)), 0) FROM stg_order_items),
        coalesce(sum(order_value::DECIMAL(18, 2)), 0)
    FROM mart_rows
    UNION ALL
    SELECT
        'payments',
        (SELECT count(*) FROM stg_order_payments),
        coalesce(sum(payment_row_count), 0)::BIGINT,
        (SELECT coalesce(sum(payment_value::DECIMAL(18, 2)), 0) FROM stg_order_payments),
        coalesce(sum(total_paid::DECIMAL(18, 2)), 0)
    FROM mart_rows
)
SELECT
    side,
    source_rows,
    mart_rows,
    mart_rows - source_rows AS row_difference,
    source_amount::DOUBLE AS source_amount,
    mart_amount::DOUBLE AS mart_amount,
    (mart_amount - source_amount)::DOUBLE AS amount_difference,
    mart_rows = source_rows AND mart_amount = source_amount AS balanced
FROM sides
