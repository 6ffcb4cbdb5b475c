WITH placed AS (
    SELECT
        recon_status, gap, customer_unique_id,
        upper(trim(person.state, ' ')) AS state,
        lower(trim(person.city, ' ')) AS city
    FROM order_balances
    LEFT JOIN dim_orders USING (order_id)
    LEFT JOIN dim_customers person USING (customer_unique_id)
)
SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS geo_level,
    state,
    city,
    count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS buyer_count,
    count(*) FILTER (recon_status != 'reconciled') AS flagged_count,
    coalesce(sum(abs(gap)) FILTER (recon_status != 'reconciled'), 0)::DOUBLE AS flagged_gap
FROM placed
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0
