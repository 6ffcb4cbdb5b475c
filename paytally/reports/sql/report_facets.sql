SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value)::INTEGER AS sort_position
FROM (
    SELECT 'order_status', order_status FROM mart_rows
    UNION SELECT 'recon_status', recon_status FROM mart_rows
    UNION SELECT 'dominant_payment_type', dominant_payment_type FROM mart_rows
) offered (facet, facet_value)
WHERE facet_value IS NOT NULL
