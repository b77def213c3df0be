WITH regular AS (
    SELECT stock_code, unit_price AS regular_price
    FROM clean_transactions
    GROUP BY stock_code, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, unit_price DESC) = 1
),
reduced AS (
    SELECT
        customer_id,
        sum(total_price::DECIMAL(38, 6))::VARCHAR::DOUBLE AS spent,
        sum((quantity * (regular_price - unit_price))::DECIMAL(38, 6))::VARCHAR::DOUBLE AS saved
    FROM clean_transactions JOIN regular USING (stock_code)
    WHERE unit_price < regular_price
    GROUP BY customer_id
)
SELECT
    customer_id, segment, churn_status, monetary,
    coalesce(spent, 0) AS discounted_revenue,
    coalesce(saved, 0) AS discount_given,
    100 * discounted_revenue / nullif(monetary, 0) AS discounted_pct
FROM customer_master LEFT JOIN reduced USING (customer_id)
