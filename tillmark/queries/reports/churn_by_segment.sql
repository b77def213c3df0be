SELECT
    segment,
    count(*) AS total_customers,
    count(*) FILTER (churn_status = 'Churned') AS churned_customers,
    round(churned_customers * 100 / total_customers * 100) / 100 AS churn_rate_pct
FROM customer_master
GROUP BY segment
