WITH ranked AS (
    SELECT *, ntile(10) OVER (ORDER BY predicted_clv DESC, customer_id)::INTEGER AS decile
    FROM scoped_masters
    WHERE scope = 'a year ago'
),
spent AS (
    SELECT customer_id, sum(total_price) AS actual
    FROM clean_transactions
    WHERE invoice_date::DATE > (SELECT reference_day - 365 FROM clean_date_range)
    GROUP BY customer_id
),
deciles AS (
    SELECT
        decile, count(*) AS customers, sum(predicted_clv) AS predicted_total,
        coalesce(sum(actual), 0) AS actual_total
    FROM ranked LEFT JOIN spent USING (customer_id)
    GROUP BY decile
)
SELECT
    *,
    100 * sum(actual_total) OVER (ORDER BY decile) / nullif(sum(actual_total) OVER (), 0)
        AS cumulative_actual_pct
FROM deciles
