WITH cohorts AS (
    SELECT
        customer_id,
        date_trunc('month', min(invoice_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS buyers,
    100 * buyers / cohort_size AS retention_pct,
    sum(total_price) AS revenue
FROM clean_transactions JOIN cohorts USING (customer_id)
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2, 3
