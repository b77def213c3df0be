SELECT
    churn_status,
    count(*) AS customers,
    round(customers * 100 / sum(customers) OVER () * 100) / 100 AS percentage,
    round(sum(monetary::DECIMAL(38, 6))::VARCHAR::DOUBLE * 100) / 100 AS total_revenue
FROM customer_master
GROUP BY churn_status
