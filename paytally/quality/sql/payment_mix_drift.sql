WITH classes AS (
    SELECT
        month,
        unnest(['payment_type', 'installments', 'payment_value']) AS trait,
        unnest([
            payment_type,
            installments::VARCHAR,
            CASE WHEN payment_value > 0 THEN floor(pow(2, floor(log2(payment_value))))::BIGINT::VARCHAR END
        ]) AS class
    FROM stg_order_payments
    JOIN (SELECT order_id, date_trunc('month', min(ordered_at)) AS month FROM stg_orders GROUP BY ALL) USING (order_id)
    WHERE month IS NOT NULL
), shares AS (
    SELECT month, trait, class, count(*) AS payments, count(*) / sum(count(*)) OVER (PARTITION BY month, trait) AS part
    FROM classes
    GROUP BY month, trait, class
), pairs AS (
    SELECT
        strftime(coalesce(later.month, earlier.month + INTERVAL 1 MONTH), '%Y-%m') AS order_month,
        coalesce(later.trait, earlier.trait) AS trait,
        coalesce(later.class, earlier.class) AS class,
        later.payments,
        coalesce(later.part, 0) AS p,
        coalesce(earlier.part, 0) AS q,
        (greatest(p, 1e-4) - greatest(q, 1e-4)) * (ln(greatest(p, 1e-4)) - ln(greatest(q, 1e-4))) AS shift
    FROM shares later
    FULL JOIN shares earlier
        ON later.month = earlier.month + INTERVAL 1 MONTH
        AND later.trait = earlier.trait
        AND later.class IS NOT DISTINCT FROM earlier.class
)
SELECT
    order_month,
    trait,
    sum(payments)::BIGINT AS row_count,
    sum(shift) AS stability_index,
    stability_index >= 0.1 AS has_drifted,
    first(class ORDER BY shift DESC, class DESC) AS main_class,
    first(p ORDER BY shift DESC, class DESC) AS share,
    first(q ORDER BY shift DESC, class DESC) AS prior_share
FROM pairs
GROUP BY order_month, trait
HAVING max(p) > 0 AND max(q) > 0
