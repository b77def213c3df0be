SELECT
    snapshot_month,
    old_segment AS from_segment,
    segment AS to_segment,
    count(*) AS customers,
    100 * customers / sum(customers) OVER (PARTITION BY snapshot_month, old_segment) AS share_pct
FROM monthly_moves
GROUP BY 1, 2, 3
