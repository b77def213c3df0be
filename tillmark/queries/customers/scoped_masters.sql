-- The customer table of each scope.
WITH parts AS (
    SELECT
        *,
        monetary / frequency AS per_order,
        frequency / (greatest(tenure_days, 30) / 30) AS per_month
    FROM scoped_customers
    WHERE customer_id IS NOT NULL
)
SELECT
    scope, customer_id, recency, frequency, monetary, r_score, f_score, m_score,
    rfm_segment_code, segment,
    round(per_order * 100) / 100 AS aov,
    round(per_month * 10000) / 10000 AS monthly_purchase_rate,
    round(per_order * per_month * 12 * 100) / 100 AS predicted_clv,
    tenure_days,
    if(recency > 90, 'Churned', 'Active') AS churn_status
FROM parts
