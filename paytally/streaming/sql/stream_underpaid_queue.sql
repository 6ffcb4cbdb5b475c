SELECT
    order_id,
    CASE
        WHEN earlier.recon_status = later.recon_status THEN 'still_open'
        WHEN earlier.recon_status = 'underpaid' THEN 'closed'
        ELSE 'opened'
    END AS case_state,
    later.recon_status,
    later.total_paid,
    later.paid_minus_value
FROM order_balances earlier
JOIN corrected_totals later USING (order_id)
WHERE 'underpaid' IN (earlier.recon_status, later.recon_status)
