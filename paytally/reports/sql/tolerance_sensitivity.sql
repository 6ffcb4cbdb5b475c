SELECT
    candidate::DOUBLE AS tolerance,
    count(*) FILTER (abs(gap) <= candidate) AS reconciled_count,
    reconciled_count / count(*) AS reconciled_share,
    count(*) FILTER (gap < -candidate AND NOT used_voucher) AS underpaid_count,
    coalesce(sum(-gap) FILTER (gap BETWEEN -candidate AND 0), 0)::DOUBLE AS shortfall_written_off,
    coalesce(sum(gap) FILTER (gap BETWEEN 0 AND candidate), 0)::DOUBLE AS surplus_kept
FROM (SELECT *, unnest([0.00, 0.01, 0.02, 0.05, 0.10, 1.00, 5.00, 10.00]) AS candidate FROM order_balances)
WHERE recon_status NOT IN ('missing_items', 'missing_payment')
GROUP BY candidate
