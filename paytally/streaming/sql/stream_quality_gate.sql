SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(order_id IS NULL, 'not_null', NULL),
        if(order_id IS NOT NULL AND is_known IS NULL, 'relationships', NULL),
        if(payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'),
            'accepted_values', NULL)
    ), ''), 'passed') AS verdict,
    count(*) AS row_count,
    coalesce(sum(payment_value::DECIMAL(18, 2)), 0)::DOUBLE AS amount
FROM stg_order_payments
LEFT JOIN (SELECT DISTINCT order_id, TRUE AS is_known FROM stg_orders) USING (order_id)
GROUP BY ALL
