SELECT
    order_month,
    recon_status,
    row_number() OVER (PARTITION BY order_month, recon_status ORDER BY abs(gap) DESC, order_id)::INTEGER AS gap_rank,
    order_id,
    gap::DOUBLE AS paid_minus_value,
    abs(gap)::DOUBLE / nullif(sum(abs(gap)) OVER (PARTITION BY order_month, recon_status), 0) AS gap_share
FROM (SELECT DISTINCT order_month, recon_status, order_id, gap FROM mart_rows)
WHERE recon_status != 'reconciled' AND order_month IS NOT NULL
QUALIFY gap_rank <= 10
