WITH products AS (
    SELECT
        segment,
        stock_code,
        sum(total_price::DECIMAL(38, 6))::DOUBLE AS revenue,
        count(DISTINCT customer_id) AS buyers
    FROM clean_transactions JOIN customer_master USING (customer_id)
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    segment,
    row_number() OVER (PARTITION BY segment ORDER BY -revenue, stock_code)::INTEGER AS revenue_rank,
    stock_code, revenue, buyers
FROM products
QUALIFY revenue_rank <= 10
