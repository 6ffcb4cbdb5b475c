WITH dated AS (
    SELECT *, min(ordered_at) OVER (PARTITION BY customer_unique_id) AS first_at
    FROM dim_orders
    WHERE customer_unique_id IS NOT NULL AND ordered_at IS NOT NULL
), cohorts AS (
    SELECT
        strftime(first_at, '%Y-%m') AS cohort_month,
        date_diff('month', first_at, ordered_at)::INTEGER AS month_offset,
        count(DISTINCT customer_unique_id) AS buyer_count,
        count(*) AS order_count,
        coalesce(sum(total_paid::DECIMAL(18, 2)), 0)::DOUBLE AS total_paid
    FROM dated
    LEFT JOIN int_order_payments USING (order_id)
    GROUP BY ALL
)
SELECT *, buyer_count / first(buyer_count) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS retention
FROM cohorts
