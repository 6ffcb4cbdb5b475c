WITH timelines AS (
    SELECT
        order_id,
        order_status,
        [ordered_at, approved_at, delivered_to_carrier_at, delivered_to_customer_at] AS times,
        unnest([1, 2, 3, 4]) AS place,
        unnest([
            'order_purchase_timestamp', 'order_approved_at',
            'order_delivered_carrier_date', 'order_delivered_customer_date'
        ]) AS stage
    FROM stg_orders
)
SELECT
    order_id,
    order_status,
    stage,
    if(times[place] IS NULL, 'missing', 'too_early') AS problem,
    (epoch_us(list_max(times[:place - 1])) - epoch_us(times[place])) // 1000000 AS seconds_early
FROM timelines
WHERE times[place] < list_max(times[:place - 1]) OR times[place] IS NULL AND list_count(times[place + 1:]) > 0
