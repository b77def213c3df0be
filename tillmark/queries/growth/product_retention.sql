WITH seen AS (
    SELECT
        customer_id,
        stock_code,
        invoice_date::DATE AS bought_on,
        min(invoice_date::DATE) OVER (PARTITION BY customer_id, stock_code) AS first_day,
        max(invoice_date::DATE) OVER (PARTITION BY customer_id) AS last_seen
    FROM clean_transactions
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
per_buyer AS (
    SELECT
        stock_code,
        bool_or(last_seen > first_day) AS returned,
        min(bought_on - first_day) FILTER (bought_on > first_day) AS waited
    FROM seen
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code, customer_id
)
SELECT
    stock_code,
    count(*) AS buyers,
    count(*) FILTER (returned) AS returned_buyers,
    count(waited) AS repeat_buyers,
    100 * repeat_buyers / nullif(returned_buyers, 0) AS retention_pct,
    median(waited) AS median_days_to_repeat
FROM per_buyer
GROUP BY stock_code
