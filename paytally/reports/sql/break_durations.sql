SELECT
    recon_status,
    count(*) AS entered_count,
    count(valid_to) AS left_count,
    max(floor(epoch(valid_to - valid_from)) / 3600) AS longest_hours,
    median(floor(epoch(valid_to - valid_from)) / 3600) AS median_hours
FROM recon_status_history
WHERE recon_status NOT IN ('reconciled', 'absent') AND valid_from IS NOT NULL
GROUP BY recon_status
