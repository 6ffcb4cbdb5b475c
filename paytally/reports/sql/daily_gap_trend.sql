WITH days AS (
    SELECT
        order_date,
        count(gap) AS order_count,
        count(*) FILTER (recon_status != 'reconciled') AS flagged_count,
        coalesce(sum(abs(gap)) FILTER (recon_status != 'reconciled'), 0)::DOUBLE AS flagged_gap,
        sum(gap) AS net_gap
    FROM (
        SELECT unnest(generate_series(min(ordered_at)::DATE, max(ordered_at)::DATE, INTERVAL 1 DAY))::DATE AS order_date
        FROM mart_rows
    )
    LEFT JOIN mart_rows ON ordered_at::DATE = order_date
    GROUP BY order_date
)
SELECT
    * EXCLUDE (net_gap),
    (sum(net_gap) OVER (ORDER BY order_date))::DOUBLE AS running_net_gap,
    sum(flagged_count) OVER four_weeks / nullif(sum(order_count) OVER four_weeks, 0) AS prior_rate,
    coalesce(
        flagged_count >= 5
        AND flagged_count * sum(order_count) OVER four_weeks > 2 * order_count * sum(flagged_count) OVER four_weeks,
        FALSE
    ) AS is_spike
FROM days
WINDOW four_weeks AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
