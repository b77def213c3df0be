WITH durations AS (
    SELECT
        if(churn_status = 'Churned', tenure_days, tenure_days + recency) AS duration_days,
        sum(count(*)) OVER (ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (churn_status = 'Churned') AS churned,
        count(*) FILTER (churn_status = 'Active') AS censored
    FROM customer_master
    WHERE recency IS NOT NULL
    GROUP BY duration_days
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY duration_days) AS survival FROM durations
