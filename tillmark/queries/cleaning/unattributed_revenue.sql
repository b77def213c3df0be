SELECT
    date_trunc('month', moment)::DATE AS invoice_month,
    country,
    count(*) AS sale_rows,
    sum(units * price) AS revenue,
    count(*) FILTER (customer IS NULL) AS unattributed_rows,
    coalesce(sum(units * price) FILTER (customer IS NULL), 0) AS unattributed_revenue,
    100 * unattributed_revenue / revenue AS unattributed_pct
FROM typed_lines
WHERE source = 'history' AND is_sale
GROUP BY 1, 2
