WITH days AS (
    SELECT DISTINCT customer_id, invoice_date::DATE AS day
    FROM kept_lines
    WHERE source IN ('history', 'feed') AND invoice_date IS NOT NULL
)
SELECT
    customer_id,
    day + 91 AS churned_on,
    day AS last_purchase_day,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_on
FROM days
WHERE customer_id IS NOT NULL
QUALIFY (returned_on <= churned_on) IS NOT TRUE
    AND (churned_on <= (SELECT reference_day FROM clean_date_range)) IS NOT TRUE
    AND churned_on <= (SELECT max(day) FROM days)
