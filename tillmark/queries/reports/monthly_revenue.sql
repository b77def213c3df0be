WITH months AS (
    SELECT
        date_trunc('month', invoice_date)::DATE AS invoice_month,
        sum(total_price) AS revenue,
        count(DISTINCT invoice_no) AS total_orders,
        count(DISTINCT customer_id) AS customers
    FROM clean_transactions
    GROUP BY 1
)
SELECT later.*, later.revenue / earlier.revenue AS growth_factor
FROM months AS later LEFT JOIN months AS earlier
    ON later.invoice_month = earlier.invoice_month + INTERVAL 1 MONTH
