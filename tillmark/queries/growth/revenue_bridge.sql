WITH spent AS (
    SELECT
        customer_id, date_trunc('month', invoice_date)::DATE AS invoice_month,
        sum(total_price) AS amount
    FROM clean_transactions
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
),
this_month AS (
    SELECT *, invoice_month = min(invoice_month) OVER (PARTITION BY customer_id) AS is_new
    FROM spent
),
month_before AS (
    SELECT customer_id, (invoice_month + INTERVAL 1 MONTH)::DATE AS invoice_month, amount AS earlier
    FROM spent
)
SELECT
    invoice_month,
    coalesce(sum(earlier), 0) AS opening_revenue,
    coalesce(sum(amount) FILTER (is_new), 0) AS new_revenue,
    coalesce(sum(amount) FILTER (NOT is_new AND earlier IS NULL), 0) AS returning_revenue,
    coalesce(sum(amount - earlier) FILTER (amount > earlier), 0) AS expansion,
    coalesce(sum(earlier - amount) FILTER (amount < earlier), 0) AS contraction,
    coalesce(sum(earlier) FILTER (amount IS NULL), 0) AS lapsed_revenue,
    coalesce(sum(amount), 0) AS closing_revenue
FROM this_month FULL JOIN month_before USING (customer_id, invoice_month)
GROUP BY invoice_month
HAVING invoice_month <= (SELECT max(invoice_month) FROM spent)
