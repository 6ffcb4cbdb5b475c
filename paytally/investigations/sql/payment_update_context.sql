SELECT DISTINCT
    update_id, paid.order_id, payment_sequential, change_kind, payment_value, changed_at,
    if(valid_from IS NULL, landed.order_status, logged.order_status) AS order_status,
    valid_from AS status_since
FROM payment_updates paid
LEFT JOIN dim_orders landed ON landed.order_id = paid.order_id
LEFT JOIN order_status_history logged
    ON logged.order_id = paid.order_id AND valid_from <= changed_at AND (valid_to IS NULL OR changed_at < valid_to)
