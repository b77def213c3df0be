SELECT
    threshold_days,
    segment,
    count(*) AS customers,
    count(*) FILTER (recency > threshold_days) AS churned_customers,
    100 * churned_customers / customers AS churn_rate_pct,
    coalesce(sum(monetary) FILTER (recency > threshold_days), 0) AS revenue_at_risk
FROM customer_master, unnest([30, 60, 90, 120, 180, 365]) AS thresholds (threshold_days)
GROUP BY threshold_days, segment
