WITH later AS (
    SELECT customer_id, sum(total_price) AS spent
    FROM clean_transactions
    WHERE invoice_date::DATE > (SELECT reference_day - 365 FROM clean_date_range)
    GROUP BY customer_id
)
SELECT
    segment,
    count(*) AS customers,
    sum(predicted_clv) AS predicted_total,
    sum(coalesce(spent, 0)) AS actual_total,
    avg(abs(predicted_clv - coalesce(spent, 0))) AS mean_abs_error
FROM scoped_masters LEFT JOIN later USING (customer_id)
WHERE scope = 'a year ago'
GROUP BY segment
