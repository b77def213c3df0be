WITH amounts AS (
    SELECT
        customer,
        sum(CASE WHEN is_clean THEN units * price ELSE 0 END::DECIMAL(38, 6)) AS bought,
        sum(CASE WHEN is_clean THEN 0 ELSE -(units * price) END::DECIMAL(38, 6)) AS returned
    FROM typed_lines
    WHERE source = 'history' AND customer IS NOT NULL
        AND (is_clean OR is_cancelled AND units < 0 AND price > 0)
    GROUP BY customer
)
SELECT
    customer AS customer_id,
    bought::DOUBLE AS gross_revenue,
    returned::DOUBLE AS refunded,
    (bought - returned)::DOUBLE AS net_revenue,
    100 * refunded / nullif(gross_revenue, 0) AS refund_pct
FROM amounts
