WITH moves AS (
    SELECT *, row(zip_code_prefix, city, state) IS DISTINCT FROM lag(row(zip_code_prefix, city, state))
        OVER (PARTITION BY customer_unique_id ORDER BY order_number) AS moved
    FROM dim_orders
    WHERE customer_unique_id IS NOT NULL AND ordered_at IS NOT NULL
), versioned AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY customer_unique_id ORDER BY order_number) AS version
    FROM moves
)
SELECT
    customer_unique_id, version, zip_code_prefix, city, state,
    min(ordered_at) AS valid_from,
    lead(min(ordered_at)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
    version = max(version) OVER (PARTITION BY customer_unique_id) AS is_current,
    count(*) AS order_count
FROM versioned
GROUP BY customer_unique_id, version, zip_code_prefix, city, state
