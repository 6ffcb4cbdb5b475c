WITH entries AS (
    SELECT order_id, if(payment_type = 'voucher', 'vouchers', 'cash') AS account, payment_value AS amount
    FROM stg_order_payments
    UNION ALL
    SELECT order_id, unnest(['sales', 'freight']), unnest([-price, -freight])
    FROM stg_order_items
    WHERE price + freight IS NOT NULL
    UNION ALL
    SELECT
        order_id,
        CASE recon_status
            WHEN 'reconciled' THEN 'rounding'
            WHEN 'missing_items' THEN 'unapplied_cash'
            WHEN 'overpaid_or_interest' THEN 'interest_and_overpayments'
            WHEN 'voucher_reduced' THEN 'discounts'
            ELSE 'receivables'
        END,
        -paid_minus_value
    FROM order_totals
), postings AS (
    SELECT order_id, account, sum(amount::DECIMAL(18, 2)) AS net
    FROM entries
    GROUP BY ALL
), months AS (
    SELECT order_id, strftime(min(ordered_at), '%Y-%m') AS order_month FROM stg_orders GROUP BY order_id
)
SELECT
    order_month,
    account,
    count(*) AS order_count,
    sum(greatest(net, 0))::DOUBLE AS debit,
    sum(greatest(-net, 0))::DOUBLE AS credit
FROM postings
LEFT JOIN months USING (order_id)
WHERE net != 0
GROUP BY ALL
