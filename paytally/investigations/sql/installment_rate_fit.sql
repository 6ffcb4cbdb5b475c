WITH points AS (
    SELECT DISTINCT
        order_id, strftime(ordered_at, '%Y-%m') AS order_month, installments - 1 AS x, ln(total_paid / order_value) AS y
    FROM card_orders
    JOIN stg_orders USING (order_id)
    WHERE recon_status = 'overpaid_or_interest' AND installments >= 2 AND ordered_at IS NOT NULL
), fitted AS (
    SELECT *, sum(x * y) OVER (PARTITION BY order_month) / sum(x * x) OVER (PARTITION BY order_month) AS slope
    FROM points
)
SELECT
    order_month,
    count(*) AS order_count,
    exp(max(slope)) - 1 AS monthly_rate,
    1 - sum(pow(y - slope * x, 2)) / sum(y * y) AS explained_share
FROM fitted
GROUP BY order_month
