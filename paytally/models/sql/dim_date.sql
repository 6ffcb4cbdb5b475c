SELECT
    calendar_date,
    strftime(calendar_date, '%Y-%m') AS order_month,
    year(calendar_date)::INTEGER AS calendar_year,
    quarter(calendar_date)::INTEGER AS calendar_quarter,
    isoyear(calendar_date)::INTEGER AS iso_year,
    week(calendar_date)::INTEGER AS iso_week,
    isodow(calendar_date)::INTEGER AS iso_weekday,
    isodow(calendar_date) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(ordered_at)::DATE, max(ordered_at)::DATE, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM stg_orders
)
