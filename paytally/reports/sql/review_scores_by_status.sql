WITH scores AS (
    SELECT order_id, review_score AS score
    FROM stg_order_reviews
    WHERE review_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY answered_at DESC NULLS LAST, review_score) = 1
)
SELECT
    recon_status,
    count(*) AS order_count,
    count(*) FILTER (score = 1) AS score_1,
    count(*) FILTER (score = 2) AS score_2,
    count(*) FILTER (score = 3) AS score_3,
    count(*) FILTER (score = 4) AS score_4,
    count(*) FILTER (score = 5) AS score_5,
    count(*) - count(score) AS unscored,
    avg(score) AS mean_score
FROM order_balances
LEFT JOIN scores USING (order_id)
GROUP BY recon_status
