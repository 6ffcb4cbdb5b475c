SELECT
    count(*) AS order_count,
    count(*) FILTER (recon_status = 'reconciled') AS reconciled_count,
    reconciled_count / nullif(order_count, 0) AS reconciled_share,
    count(*) FILTER (recon_status = 'underpaid') AS underpaid_count,
    coalesce(sum(abs(gap)) FILTER (recon_status != 'reconciled'), 0)::DOUBLE AS flagged_gap
FROM selected_orders
