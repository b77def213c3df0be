WITH favourites AS (
    SELECT
        customer_id,
        stock_code,
        sum(total_price::DECIMAL(38, 6)) AS spend,
        max(invoice_date)::DATE AS last_bought_on
    FROM clean_transactions
    WHERE stock_code IN (
        SELECT stock_code FROM clean_transactions
        WHERE invoice_date::DATE >= (SELECT reference_day - 90 FROM clean_date_range)
    )
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, stock_code) = 1
)
SELECT customer_id, segment, stock_code, spend::DOUBLE AS product_spend, last_bought_on
FROM retention_actions LEFT JOIN favourites USING (customer_id)
WHERE campaign = 'win_back'
