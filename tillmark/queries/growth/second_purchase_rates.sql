WITH starts AS (
    SELECT
        first_purchase::DATE AS first_day,
        min(invoice_date::DATE) FILTER (invoice_date::DATE > first_purchase::DATE) AS second_day
    FROM customer_tenure JOIN clean_transactions USING (customer_id)
    GROUP BY customer_id, first_purchase
)
SELECT
    date_trunc('month', first_day)::DATE AS cohort_month,
    within_days,
    count(*) AS customers,
    count(*) FILTER (second_day <= first_day + within_days) AS repeat_customers,
    100 * repeat_customers / customers AS repeat_pct
FROM (SELECT *, unnest([30, 60, 90, 180]) AS within_days FROM starts)
WHERE first_day + within_days <= (SELECT reference_day FROM clean_date_range)
GROUP BY cohort_month, within_days
