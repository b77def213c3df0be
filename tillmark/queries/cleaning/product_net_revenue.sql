WITH amounts AS (
    SELECT
        stock_code,
        coalesce(sum(units) FILTER (is_sale), 0)::BIGINT AS units_sold,
        coalesce(-sum(units) FILTER (is_cancelled), 0)::BIGINT AS units_returned,
        coalesce(sum((units * price)::DECIMAL(38, 6)) FILTER (is_sale), 0) AS sold,
        coalesce(-sum((units * price)::DECIMAL(38, 6)) FILTER (is_cancelled), 0) AS returned
    FROM typed_lines
    WHERE source = 'history' AND (is_sale OR is_cancelled AND units < 0 AND price > 0)
    GROUP BY stock_code
)
SELECT
    stock_code,
    units_sold,
    units_returned,
    sold::DOUBLE AS gross_revenue,
    returned::DOUBLE AS refunded,
    (sold - returned)::DOUBLE AS net_revenue,
    100 * refunded / nullif(gross_revenue, 0) AS refund_pct
FROM amounts
