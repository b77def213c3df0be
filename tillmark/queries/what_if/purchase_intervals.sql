WITH gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM clean_transactions)
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
)
SELECT
    customer_id,
    count(*) AS purchase_days,
    avg(gap) AS avg_gap_days,
    median(gap) AS median_gap_days,
    max(gap) AS max_gap_days,
    ((SELECT reference_day FROM clean_date_range) - max(day)) / avg(gap) AS overdue_ratio
FROM gaps
GROUP BY customer_id
