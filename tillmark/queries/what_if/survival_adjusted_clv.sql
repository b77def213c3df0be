WITH lifespan AS (
    SELECT sum(coalesce(
        (SELECT arg_max(survival, duration_days) FROM survival_curve WHERE duration_days <= day), 1
    )) / 30 AS lifespan_months
    FROM range(720) AS horizon (day)
)
SELECT
    customer_id, segment, predicted_clv, lifespan_months,
    monetary * 30 / greatest(tenure_days, 30) * lifespan_months AS adjusted_clv
FROM customer_master, lifespan
