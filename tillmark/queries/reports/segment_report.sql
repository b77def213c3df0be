SELECT
    segment,
    count(*) AS customers,
    round(sum(monetary::DECIMAL(38, 6))::VARCHAR::DOUBLE / customers * 100) / 100 AS avg_monetary,
    round(sum(monetary::DECIMAL(38, 6))::VARCHAR::DOUBLE * 100) / 100 AS total_revenue
FROM rfm_segmented
GROUP BY segment
