SELECT
    recon_status,
    CASE
        WHEN age > 365 THEN 'over_365'
        WHEN age > 90 THEN '91-365'
        WHEN age > 30 THEN '31-90'
        WHEN age >= 0 THEN '0-30'
        ELSE 'undated'
    END AS age_bucket,
    count(*) AS order_count,
    sum(abs(gap))::DOUBLE AS abs_gap,
    min(ordered_at) AS oldest_ordered_at
FROM (SELECT *, max(ordered_at::DATE) OVER () - ordered_at::DATE AS age FROM mart_rows)
WHERE recon_status != 'reconciled'
GROUP BY ALL
