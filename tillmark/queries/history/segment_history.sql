WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_month) - row_number() OVER (
            PARTITION BY customer_id, segment, churn_status ORDER BY snapshot_month
        ) AS run,
        snapshot_month = max(snapshot_month) OVER () AS is_latest
    FROM monthly_snapshots
)
SELECT
    customer_id,
    min(snapshot_month) AS valid_from,
    if(bool_or(is_latest), NULL, max(snapshot_month) + INTERVAL 1 MONTH)::DATE AS valid_to,
    segment,
    churn_status,
    bool_or(is_latest) AS is_current
FROM runs
GROUP BY customer_id, segment, churn_status, run
