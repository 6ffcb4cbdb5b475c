WITH months AS (
    SELECT
        category,
        date_trunc('month', order_date) AS first_day,
        count(*) AS line_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(price::DECIMAL(18, 2)), 0) AS revenue,
        coalesce(sum(freight::DECIMAL(18, 2)), 0) AS freight
    FROM fact_order_items
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.category,
    strftime(this.first_day, '%Y-%m') AS order_month,
    this.line_count,
    this.order_count,
    this.revenue::DOUBLE AS revenue,
    this.freight::DOUBLE AS freight,
    this.revenue::DOUBLE / nullif(sum(this.revenue) OVER (PARTITION BY this.first_day), 0) AS revenue_share,
    (this.revenue - earlier.revenue)::DOUBLE AS revenue_change
FROM months this
LEFT JOIN months earlier ON earlier.category = this.category AND earlier.first_day + INTERVAL 1 MONTH = this.first_day
