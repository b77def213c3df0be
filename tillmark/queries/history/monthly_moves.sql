-- Each customer of the last eleven snapshots, beside their state a month earlier.
SELECT later.*, earlier.segment AS old_segment, earlier.churn_status AS old_status
FROM monthly_snapshots AS later LEFT JOIN monthly_snapshots AS earlier
    ON later.customer_id = earlier.customer_id
    AND later.snapshot_month = earlier.snapshot_month + INTERVAL 1 MONTH
WHERE later.snapshot_month > (SELECT min(snapshot_month) FROM snapshot_months)
