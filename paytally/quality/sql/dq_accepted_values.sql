SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_order_payments', 'payment_type', payment_type
    FROM stg_order_payments
    WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
    UNION ALL
    SELECT 'fct_order_reconciliation', 'recon_status', recon_status
    FROM fct_order_reconciliation
    WHERE recon_status NOT IN (
        'reconciled', 'missing_items', 'missing_payment', 'overpaid_or_interest', 'underpaid', 'voucher_reduced'
    )
) offenders (model, column_name, bad_value)
GROUP BY ALL
