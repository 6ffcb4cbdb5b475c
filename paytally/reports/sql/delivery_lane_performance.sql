WITH shipments AS (
    SELECT
        line.seller_state,
        line.customer_state,
        order_id,
        delivered_to_customer_at::DATE - ordered_at::DATE AS days,
        delivered_to_customer_at::DATE > estimated_delivery_at::DATE AS is_late,
        sum(freight::DECIMAL(18, 2)) AS freight
    FROM fact_order_items AS line
    JOIN dim_orders USING (order_id)
    WHERE delivered_to_customer_at >= ordered_at
    GROUP BY ALL
)
SELECT
    seller_state,
    customer_state,
    count(*) AS order_count,
    list(days ORDER BY days)[(count(*) + 1) // 2]::INTEGER AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10]::INTEGER AS p90_days,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(freight), 0)::DOUBLE AS freight
FROM shipments
GROUP BY seller_state, customer_state
