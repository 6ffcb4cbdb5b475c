WITH RECURSIVE links AS (
    SELECT DISTINCT one.order_id AS here, other.order_id AS there
    FROM stg_order_reviews one
    JOIN stg_order_reviews other USING (review_id)
    WHERE one.order_id != other.order_id
), reach (order_id, reached) AS (
    SELECT here, here FROM links
    UNION
    SELECT order_id, there FROM reach JOIN links ON here = reached
)
SELECT
    reach.order_id,
    min(reached) AS group_id,
    count(*) AS group_size,
    count(*) FILTER (recon_status != 'reconciled') AS flagged_count,
    coalesce(sum(gap), 0)::DOUBLE AS group_gap,
    flagged_count > 0 AND abs(coalesce(sum(gap), 0)) <= 0.01 AS nets_out
FROM reach
LEFT JOIN order_balances balance ON balance.order_id = reached
GROUP BY reach.order_id
