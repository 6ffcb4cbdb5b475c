SELECT
    changed_at::DATE AS posting_date,
    payment_type,
    count(*) FILTER (NOT is_late) AS on_time_count,
    coalesce(sum(payment_value::DECIMAL(18, 2)) FILTER (NOT is_late), 0)::DOUBLE AS on_time_amount,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(payment_value::DECIMAL(18, 2)) FILTER (is_late), 0)::DOUBLE AS late_amount
FROM (SELECT DISTINCT *, received_at > changed_at + INTERVAL 24 HOURS AS is_late FROM payment_updates)
WHERE change_kind != 'delete'
GROUP BY ALL
