SELECT
    customer_id,
    monetary,
    row_number() OVER largest_first AS spend_rank,
    100 * spend_rank / count(*) OVER () AS cumulative_customer_pct,
    100 * sum(spend) OVER largest_first / nullif(sum(spend) OVER (), 0) AS cumulative_revenue_pct,
    10 * (sum(spend) OVER largest_first - spend) < 8 * sum(spend) OVER () AS in_top_80
FROM (SELECT *, monetary::DECIMAL(38, 6) AS spend FROM customer_master)
WINDOW largest_first AS (ORDER BY monetary DESC, customer_id)
