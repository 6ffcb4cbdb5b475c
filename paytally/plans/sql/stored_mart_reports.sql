WITH editions AS (
    SELECT 'initial' AS edition, * FROM fct_order_reconciliation
    UNION ALL
    SELECT 'refreshed', * EXCLUDE (refreshed) FROM incremental_mart_refresh
), marts AS (
    SELECT
        *,
        paid_minus_value::DECIMAL(18, 2) AS gap,
        order_status IS NOT NULL AND dominant_payment_type IS NOT NULL AS is_selected,
        max(ordered_at::DATE) OVER (PARTITION BY edition) - ordered_at::DATE AS age
    FROM editions
)
SELECT edition, 'status_triage' AS report, recon_status AS label, count(*) AS order_count, sum(gap)::DOUBLE AS amount
FROM marts
GROUP BY ALL
UNION ALL
SELECT edition, 'report_method_counts', dominant_payment_type, count(*), NULL
FROM marts
WHERE is_selected
GROUP BY ALL
UNION ALL
SELECT edition, 'report_monthly_gap', order_month, NULL, sum(abs(gap))::DOUBLE
FROM marts
WHERE is_selected AND recon_status != 'reconciled' AND order_month IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT
    edition,
    'break_aging',
    recon_status || '/' || CASE
        WHEN age > 365 THEN 'over_365'
        WHEN age > 90 THEN '91-365'
        WHEN age > 30 THEN '31-90'
        WHEN age >= 0 THEN '0-30'
        ELSE 'undated'
    END,
    count(*),
    sum(abs(gap))::DOUBLE
FROM marts
WHERE recon_status != 'reconciled'
GROUP BY ALL
UNION ALL
SELECT edition, 'report_underpaid_queue', order_id, count(*), min(paid_minus_value)
FROM marts
WHERE is_selected AND recon_status = 'underpaid'
GROUP BY ALL
