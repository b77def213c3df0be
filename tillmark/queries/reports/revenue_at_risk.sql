SELECT
    coalesce(segment, 'All') AS segment,
    count(*) FILTER (churn_status = 'Churned') AS churned_customers,
    coalesce(sum(monetary), 0) AS revenue,
    coalesce(sum(monetary) FILTER (churn_status = 'Churned'), 0) AS revenue_at_risk,
    100 * revenue_at_risk / nullif(revenue, 0) AS at_risk_pct,
    100 * revenue_at_risk / nullif(max(revenue_at_risk) OVER (), 0) AS share_of_risk_pct
FROM customer_master
GROUP BY ROLLUP (customer_master.segment)
