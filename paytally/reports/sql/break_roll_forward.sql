WITH states AS (
    SELECT
        *,
        recon_status NOT IN ('reconciled', 'absent') AS is_open,
        lag(is_open) OVER timeline AS was_open,
        lead(changed_at) OVER timeline AS replaced_at
    FROM order_balance_history
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
), days AS (
    SELECT
        changed_at::DATE AS change_date,
        count(*) FILTER (is_open AND NOT was_open) AS raised_count,
        count(*) FILTER (was_open AND NOT is_open) AS resolved_count
    FROM states
    WHERE changed_at IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT
        paid_minus_value,
        coalesce(changed_at::DATE, DATE '-infinity') AS since,
        coalesce(replaced_at::DATE, DATE 'infinity') AS until
    FROM states
    WHERE is_open
    UNION ALL
    SELECT paid_minus_value, DATE '-infinity', DATE 'infinity'
    FROM order_balances
    ANTI JOIN payment_updates USING (order_id)
    WHERE recon_status != 'reconciled'
)
SELECT
    change_date,
    count(*) FILTER (since < change_date) AS opening_count,
    raised_count,
    resolved_count,
    count(*) FILTER (until > change_date) AS closing_count,
    coalesce(sum(abs(paid_minus_value)::DECIMAL(18, 2)) FILTER (until > change_date), 0)::DOUBLE AS closing_gap
FROM days
LEFT JOIN spells ON change_date BETWEEN since AND until
GROUP BY ALL
