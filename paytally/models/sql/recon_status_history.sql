WITH entered AS (
    SELECT *
    FROM order_balance_history
    QUALIFY recon_status IS DISTINCT FROM lag(recon_status) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    order_id,
    row_number() OVER timeline AS version,
    recon_status,
    changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM entered
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST)
