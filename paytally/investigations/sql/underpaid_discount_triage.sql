WITH underpaid AS (
    SELECT
        *,
        abs(gap + items_freight::DECIMAL(18, 2)) <= 0.01 AS is_freight,
        list_min([p FOR p IN [5, 10, 15, 20] IF abs(100 * gap + p * items_price::DECIMAL(18, 2)) <= 1]) AS discount
    FROM order_balances
    WHERE recon_status = 'underpaid'
)
SELECT
    order_id,
    -paid_minus_value AS shortfall,
    items_price,
    items_freight,
    CASE
        WHEN is_freight THEN 'free_shipping'
        WHEN discount > 0 THEN 'percent_discount'
        ELSE 'unexplained'
    END AS explanation,
    if(is_freight, NULL, discount) AS discount_percent
FROM underpaid
