WITH countries AS (
    SELECT country, sum(total_price::DECIMAL(38, 6))::DOUBLE AS revenue
    FROM clean_transactions
    GROUP BY country
)
SELECT
    country,
    (row_number() OVER largest_first)::INTEGER AS revenue_rank,
    revenue,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_pct,
    100 * sum(revenue) OVER largest_first / nullif(sum(revenue) OVER (), 0) AS cumulative_pct
FROM countries
WINDOW largest_first AS (ORDER BY revenue DESC, country NULLS LAST)
