WITH single_orders AS (
    SELECT *
    FROM stg_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id, order_status, ordered_at, approved_at,
            delivered_to_carrier_at, delivered_to_customer_at, estimated_delivery_at
    ) = 1
), single_customers AS (
    SELECT *
    FROM stg_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id, zip_code_prefix, city, state) = 1
)
SELECT
    * EXCLUDE (approved_at, delivered_to_carrier_at),
    CASE WHEN customer_unique_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY customer_unique_id ORDER BY ordered_at, order_id)
    END AS order_number
FROM single_orders
LEFT JOIN single_customers USING (customer_id)
