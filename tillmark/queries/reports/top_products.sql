WITH products AS (
    SELECT
        stock_code,
        sum(total_price::DECIMAL(38, 6))::DOUBLE AS revenue,
        sum(quantity)::BIGINT AS units
    FROM clean_transactions
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
),
names AS (
    SELECT stock_code, description
    FROM clean_transactions
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT
    row_number() OVER (ORDER BY revenue DESC, stock_code)::INTEGER AS revenue_rank,
    stock_code, description, revenue, units
FROM products LEFT JOIN names USING (stock_code)
QUALIFY revenue_rank <= 10
