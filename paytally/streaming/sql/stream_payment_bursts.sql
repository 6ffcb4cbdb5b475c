WITH pauses AS (
    SELECT
        *,
        changed_at > lag(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) + INTERVAL 30 MINUTES AS paused
    FROM (SELECT DISTINCT * FROM payment_updates)
), sessions AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY order_id ORDER BY changed_at) AS session FROM pauses
)
SELECT
    order_id,
    min(changed_at) AS started_at,
    max(changed_at) AS ended_at,
    count(*) AS update_count,
    count(*) FILTER (change_kind = 'delete') AS delete_count,
    count(DISTINCT payment_sequential) AS payments_touched
FROM sessions
GROUP BY order_id, session
HAVING count(*) >= 3
