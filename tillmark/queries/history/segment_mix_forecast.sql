WITH RECURSIVE names AS (SELECT DISTINCT segment FROM score_cells),
chances AS (
    SELECT
        segment,
        coalesce(to_segment, segment) AS next_segment,
        coalesce(sum(customers) / sum(sum(customers)) OVER (PARTITION BY segment), 1) AS chance
    FROM names LEFT JOIN segment_migration ON segment = from_segment
    GROUP BY segment, to_segment
),
mixes (months_ahead, segment, expected) AS (
    SELECT 0, segment, count(*)::DOUBLE
    FROM monthly_snapshots
    WHERE snapshot_month = (SELECT max(snapshot_month) FROM snapshot_months)
    GROUP BY segment
    UNION ALL
    SELECT months_ahead + 1, next_segment, sum(expected * chance)
    FROM mixes JOIN chances USING (segment)
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT months_ahead::INTEGER AS months_ahead, segment, coalesce(expected, 0) AS expected_customers
FROM (SELECT * FROM names, range(13) AS steps (months_ahead))
LEFT JOIN mixes USING (months_ahead, segment)
