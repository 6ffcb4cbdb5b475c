SELECT *, abs(paid_minus_value) AS abs_gap
FROM fct_order_reconciliation
WHERE order_status IN ('delivered', 'shipped', 'canceled')
    AND recon_status IN ('underpaid', 'overpaid_or_interest', 'missing_items', 'missing_payment')
    AND dominant_payment_type IN ('credit_card', 'boleto')
