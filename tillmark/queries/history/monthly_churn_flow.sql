SELECT
    snapshot_month,
    count(*) FILTER (old_status = 'Active') AS opening_active,
    count(*) FILTER (old_status IS NULL) AS new_customers,
    count(*) FILTER (old_status = 'Churned' AND churn_status = 'Active') AS reactivated,
    count(*) FILTER (old_status = 'Active' AND churn_status = 'Churned') AS newly_churned,
    count(*) FILTER (churn_status = 'Active') AS closing_active,
    100 * newly_churned / nullif(opening_active, 0) AS monthly_churn_pct
FROM monthly_moves
GROUP BY snapshot_month
