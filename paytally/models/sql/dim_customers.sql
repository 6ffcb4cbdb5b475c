SELECT customer_unique_id, zip_code_prefix, city, state
FROM stg_customers
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id, zip_code_prefix, city, state) = 1
