SELECT
    coalesce(earlier.recon_status, 'absent') AS old_status,
    coalesce(later.recon_status, 'absent') AS new_status,
    count(*) AS order_count,
    count(*) FILTER (coalesce(earlier.gap, 0) != coalesce(later.gap, 0)) AS changed_count,
    coalesce(sum(earlier.gap), 0)::DOUBLE AS old_net_gap,
    coalesce(sum(later.gap), 0)::DOUBLE AS new_net_gap
FROM order_totals earlier
FULL JOIN corrected_totals later USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY ALL
