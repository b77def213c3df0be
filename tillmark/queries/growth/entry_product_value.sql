WITH entries AS (
    SELECT DISTINCT customer_id, stock_code
    FROM clean_transactions JOIN customer_tenure USING (customer_id)
    WHERE invoice_date::DATE = first_purchase::DATE AND stock_code IS NOT NULL
)
SELECT
    stock_code,
    count(*) AS customers_won,
    100 * avg((tenure_days > 0)::INTEGER) AS repeat_pct,
    100 * avg((churn_status = 'Churned')::INTEGER) AS churn_rate_pct,
    avg(predicted_clv) AS avg_predicted_clv
FROM entries JOIN customer_master USING (customer_id)
GROUP BY stock_code
