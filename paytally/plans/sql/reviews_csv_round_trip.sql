WITH missing (spelling) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
)
SELECT * REPLACE (
    if(review_id IN (FROM missing), NULL, review_id) AS review_id,
    if(order_id IN (FROM missing), NULL, order_id) AS order_id,
    if(review_comment_title IN (FROM missing), NULL, review_comment_title) AS review_comment_title,
    if(review_comment_message IN (FROM missing), NULL, review_comment_message) AS review_comment_message
)
FROM raw_order_reviews
