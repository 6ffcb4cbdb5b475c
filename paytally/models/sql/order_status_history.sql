WITH changes AS (
    SELECT *, row_number() OVER timeline = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER timeline AS changed
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, update_id)
), versioned AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS version
    FROM changes
)
SELECT
    order_id, version, order_status,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
    count(*) AS update_count
FROM versioned
GROUP BY order_id, version, order_status
