SELECT
    installments,
    count(*) AS order_count,
    count(*) FILTER (recon_status = 'overpaid_or_interest') AS overpaid_count,
    coalesce(sum(gap) FILTER (recon_status = 'overpaid_or_interest'), 0)::DOUBLE AS overpaid_amount,
    median(paid_minus_value / order_value) FILTER (recon_status = 'overpaid_or_interest') AS median_markup
FROM card_orders
GROUP BY installments
