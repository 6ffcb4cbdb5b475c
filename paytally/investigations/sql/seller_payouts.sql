WITH current_orders AS (
    SELECT order_id, order_status, order_purchase_timestamp AS ordered_at
    FROM merge_order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id, order_status, ordered_at) = 1
), sales AS (
    SELECT order_id, seller_id, sum(round((price + freight) * 100)::BIGINT) AS cents
    FROM stg_order_items
    WHERE round((price + freight) * 100) > 0
    GROUP BY ALL
), parts AS (
    SELECT
        seller_id,
        ordered_at,
        cents,
        sum(cents) OVER (PARTITION BY order_id) AS whole,
        sum(cents) OVER (PARTITION BY order_id ORDER BY seller_id NULLS FIRST) AS through,
        least(greatest(round(total_paid * 100)::BIGINT, 0), whole) AS collected,
        collected * through // whole - collected * (through - cents) // whole AS part
    FROM sales
    JOIN current_orders USING (order_id)
    LEFT JOIN corrected_totals USING (order_id)
    WHERE lower(trim(order_status, ' ')) = 'delivered'
)
SELECT
    seller_id,
    strftime(ordered_at, '%Y-%m') AS order_month,
    count(*) AS order_count,
    sum(cents) / 100 AS sold_value,
    sum(part) / 100 AS payout,
    sum(cents - part) / 100 AS withheld
FROM parts
GROUP BY ALL
