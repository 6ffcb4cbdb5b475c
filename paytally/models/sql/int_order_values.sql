SELECT
    order_id,
    count(*) AS item_count,
    round(sum(price::DECIMAL(18, 4)), 2)::DOUBLE AS items_price,
    round(sum(freight::DECIMAL(18, 4)), 2)::DOUBLE AS items_freight,
    round(sum(price::DECIMAL(18, 4) + freight::DECIMAL(18, 4)), 2)::DOUBLE AS order_value
FROM stg_order_items
GROUP BY order_id
