-- The ten measures of every slice. The grand total and the saved filters have a row even if empty.
WITH slices AS (
    SELECT slice FROM sliced_lines
    UNION SELECT ['subtotal', 'nnn', NULL, NULL, NULL]
    UNION SELECT ['filter', filter_id::VARCHAR] FROM report_filters
),
sales AS (
    SELECT slice, sum(total_price) AS revenue, count(DISTINCT invoice_no) AS orders
    FROM sliced_lines
    GROUP BY slice
),
buyers AS (
    SELECT
        slice,
        count(*) AS customers,
        count(*) FILTER (churn_status = 'Churned') AS churned,
        sum(predicted_clv) AS value,
        sum(monetary) FILTER (churn_status = 'Churned') AS at_risk
    FROM (SELECT DISTINCT slice, customer_id FROM sliced_lines)
    JOIN customer_master USING (customer_id)
    GROUP BY slice
)
SELECT
    slice,
    revenue AS total_revenue,
    coalesce(orders, 0) AS total_orders,
    revenue / orders AS avg_order_value,
    coalesce(customers, 0) AS total_customers,
    coalesce(churned, 0) AS churned_customers,
    coalesce(customers - churned, 0) AS active_customers,
    100 * churned / customers AS churn_rate_pct,
    value AS total_predicted_clv,
    value / customers AS avg_predicted_clv,
    at_risk AS revenue_at_risk
FROM slices LEFT JOIN sales USING (slice) LEFT JOIN buyers USING (slice)
