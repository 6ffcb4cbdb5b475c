SELECT
    recon_status,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS order_share,
    sum(gap)::DOUBLE AS net_gap
FROM mart_rows
GROUP BY recon_status
