WITH stored_side AS (
    SELECT * FROM fct_order_reconciliation
), expected_side AS (
    SELECT * EXCLUDE (refreshed) FROM incremental_mart_refresh
), unequal AS (
    (SELECT * FROM stored_side EXCEPT ALL SELECT * FROM expected_side)
    UNION ALL
    (SELECT * FROM expected_side EXCEPT ALL SELECT * FROM stored_side)
), sides AS (
    SELECT *, 1 AS sign FROM stored_side UNION ALL SELECT *, -1 FROM expected_side
), cells AS (
    SELECT
        order_id,
        sign,
        unnest(range(11)) AS place,
        unnest([
            'order_status', 'ordered_at', 'order_month', 'order_value', 'item_count', 'total_paid',
            'payment_row_count', 'used_voucher', 'dominant_payment_type', 'paid_minus_value', 'recon_status'
        ]) AS name,
        unnest([
            order_status, ordered_at::TEXT, order_month, order_value::TEXT, item_count::TEXT, total_paid::TEXT,
            payment_row_count::TEXT, used_voucher::TEXT, dominant_payment_type, paid_minus_value::TEXT, recon_status
        ]) AS value
    FROM sides
), one_sided AS (
    SELECT DISTINCT order_id, place, name FROM cells GROUP BY order_id, place, name, value HAVING min(sign) = max(sign)
), tallies AS (
    SELECT
        order_id,
        count(*) FILTER (sign = 1) AS stored_rows,
        count(*) FILTER (sign = -1) AS expected_rows,
        sum(sign * paid_minus_value::DECIMAL(18, 2))::DOUBLE AS gap_difference
    FROM sides
    GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'extra' ELSE 'different' END AS finding,
    stored_rows,
    expected_rows,
    if(finding = 'different', (
        SELECT coalesce(string_agg(name, ', ' ORDER BY place), '(none)')
        FROM one_sided
        WHERE one_sided.order_id IS NOT DISTINCT FROM tallies.order_id
    ), NULL) AS differing_columns,
    gap_difference
FROM tallies
SEMI JOIN unequal ON unequal.order_id IS NOT DISTINCT FROM tallies.order_id
