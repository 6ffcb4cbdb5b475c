SELECT
    canceled.order_id,
    canceled_at,
    count(DISTINCT update_id) AS refund_count,
    min(changed_at) AS first_refund_at,
    if(refund_count > 0, 'refunded', 'no_refund') AS outcome
FROM (
    SELECT order_id, min(changed_at) AS canceled_at FROM order_updates WHERE order_status = 'canceled' GROUP BY ALL
) canceled
LEFT JOIN payment_updates refund
    ON refund.order_id = canceled.order_id
    AND change_kind = 'delete'
    AND changed_at BETWEEN canceled_at AND canceled_at + INTERVAL 168 HOURS
GROUP BY canceled.order_id, canceled_at
