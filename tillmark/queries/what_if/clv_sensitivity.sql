WITH scenarios AS (
    SELECT *, monetary * 30 / greatest(tenure_days, floor_days) * lifespan_months AS value
    FROM customer_master,
        unnest([1, 7, 30, 90]) AS floors (floor_days),
        unnest([6, 12, 24]) AS lifespans (lifespan_months)
)
SELECT
    floor_days, lifespan_months, segment,
    count(*) FILTER (coalesce(tenure_days, 0) < floor_days) AS floored_customers,
    sum(value) AS total_clv,
    avg(value) AS avg_clv,
    max(value) AS max_clv
FROM scenarios
GROUP BY ALL
