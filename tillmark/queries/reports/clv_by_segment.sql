WITH totals AS (
    SELECT
        segment,
        count(*) AS customers,
        sum(historical_clv::DECIMAL(38, 6))::VARCHAR::DOUBLE AS past,
        sum(predicted_clv::DECIMAL(38, 6))::VARCHAR::DOUBLE AS future
    FROM clv_analysis
    GROUP BY segment
)
SELECT
    segment,
    customers,
    round(past / customers * 100) / 100 AS avg_historical_clv,
    round(future / customers * 100) / 100 AS avg_predicted_clv,
    round(future * 100) / 100 AS total_predicted_clv
FROM totals
