WITH id_rows AS (
    SELECT order_id, 'order' AS kind FROM stg_orders
    UNION ALL SELECT order_id, 'item' FROM stg_order_items
    UNION ALL SELECT order_id, 'payment' FROM stg_order_payments
), judged AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
        WHEN order_id IN (SELECT order_id FROM stg_orders GROUP BY ALL HAVING count(*) > 1) THEN 'repeated_order'
        WHEN order_id IN (SELECT order_id FROM stg_orders WHERE customer_id IS NULL) THEN 'null_customer_id'
        WHEN order_id IN (SELECT order_id FROM stg_order_items WHERE product_id IS NULL) THEN 'null_product_id'
        WHEN order_id IN (
            SELECT order_id FROM stg_order_payments
            WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
        ) THEN 'bad_payment_type'
        WHEN order_id IN (SELECT order_id FROM order_totals WHERE total_paid < 0 OR order_value < 0)
            THEN 'negative_total'
    END AS reason
    FROM id_rows
)
SELECT
    order_id,
    reason,
    count(*) FILTER (kind = 'order') AS order_rows,
    count(*) FILTER (kind = 'item') AS item_rows,
    count(*) FILTER (kind = 'payment') AS payment_rows
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
